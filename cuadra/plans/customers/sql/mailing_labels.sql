WITH titled AS (
    SELECT nro_cliente,
           [array_to_string([upper(w[1]) || lower(w[2:])
                             FOR w IN regexp_extract_all(t, '[\pL\pN]+|[^\pL\pN]+')], '')
            FOR t IN [concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno), direccion]]
               AS titles
    FROM cliente
)
SELECT nro_cliente, titles[1] AS addressee, titles[2] AS street FROM titled
