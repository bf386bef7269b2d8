WITH all_values (table_name, column_name, repeated_value) AS (
    SELECT 'cliente', 'mail', mail FROM cliente
    UNION ALL SELECT 'catalogo', 'nombre', nombre FROM catalogo WHERE campo = 'id_marca'
    UNION ALL SELECT 'venta', 'id_venta', id_venta::VARCHAR
    FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
)
SELECT *, count(*) AS row_count
FROM all_values
WHERE repeated_value <> ''
GROUP BY ALL
HAVING count(*) > 1
