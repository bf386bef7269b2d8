WITH cashiers AS (
    SELECT id_emp,
           [array_to_string([upper(w[1]) || lower(w[2:])
                             FOR w IN regexp_extract_all(t, '[\pL\pN]+|[^\pL\pN]+')], '')
            FOR t IN [concat(pnombre, ' ', appaterno, ' ', apmaterno), c.nombre]] AS titles
    FROM empleado
    JOIN catalogo k ON k.campo = 'id_categoria_emp' AND k.codigo = id_categoria_emp
    JOIN catalogo c ON c.campo = 'codcomuna' AND c.codigo = codcomuna
    WHERE k.nombre ILIKE '%cajero%'
)
SELECT id_emp, titles[1] AS cashier_name, titles[2] AS city, count(*) AS tickets,
       sum(total)::DECIMAL(28, 2) AS total_sold,
       sum(valor_comision)::DECIMAL(28, 2) AS total_commission
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
JOIN cashiers USING (id_emp)
WHERE valor_comision IS NOT NULL
GROUP BY id_emp, titles
HAVING sum(total) > 50000
ORDER BY total_sold DESC, id_emp
