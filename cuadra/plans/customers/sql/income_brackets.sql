SELECT nro_cliente, concat(format('{:,}', numrun), '-', dvrun) AS rut,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
           concat(pnombre, ' ', appaterno, ' ', apmaterno), '[\pL\pN]+|[^\pL\pN]+')], '')
               AS full_name,
       format('${:,}', round(renta)::BIGINT) AS income,
       'TRAMO ' || CASE WHEN renta > 500000 THEN 1 WHEN renta >= 400000 THEN 2
                        WHEN renta BETWEEN 200000 AND 399999 THEN 3 ELSE 4 END AS bracket
FROM cliente
WHERE celular IS NOT NULL AND renta BETWEEN 150000 AND 900000
ORDER BY full_name, nro_cliente
