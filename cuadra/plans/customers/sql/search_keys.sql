SELECT nro_cliente, nullif(upper(trim(appaterno, ' ')), '') AS surname_key,
       nullif(lower(trim(mail, ' ')), '') AS mail_key
FROM cliente
