SELECT nro_cliente, concat(numrun, '-', dvrun) AS plain_id,
       concat(format('{:,}', numrun), '-', dvrun) AS grouped_id,
       if(numrun < 100000000, format('{:,}', numrun + 100000000)[2:], format('{:,}', numrun))
           AS padded_id
FROM cliente
