SELECT nro_cliente, if(numrun < 100000000, format('{:,}', numrun + 100000000)[2:],
                       format('{:,}', numrun)) AS rut,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
           concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno),
           '[\pL\pN]+|[^\pL\pN]+')], '') AS full_name,
       upper(o.nombre) AS occupation, strftime(fecha_inscripcion, '%d-%m-%Y') AS signup_date,
       direccion
FROM cliente
JOIN catalogo t ON t.campo = 'cod_tipo_cliente' AND t.codigo = cod_tipo_cliente
JOIN catalogo o ON o.campo = 'cod_prof_ofic' AND o.codigo = cod_prof_ofic
WHERE t.nombre = 'Trabajadores dependientes' AND upper(o.nombre) IN ('CONTADOR', 'VENDEDOR')
  AND year(fecha_inscripcion) > (SELECT round(avg(year(fecha_inscripcion))) FROM cliente)
ORDER BY numrun, nro_cliente
