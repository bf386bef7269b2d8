SELECT folio,
       coalesce(id_venta,
                (SELECT coalesce(max(id_venta) + 3, 5050) FROM venta)
                + 3 * (row_number() OVER arrival - 1)) AS id_venta,
       sales.id_venta IS NULL AS is_new
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC) sales
WINDOW arrival AS (PARTITION BY sales.id_venta IS NULL ORDER BY fecha_registro, folio)
