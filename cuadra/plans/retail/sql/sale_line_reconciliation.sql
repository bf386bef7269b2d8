WITH sales AS (
    SELECT folio, total, coalesce(len(detalle), 0) AS line_count,
           coalesce(list_sum([item.subtotal FOR item IN detalle]), 0)::DECIMAL(28, 2) AS line_total
    FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
)
SELECT *, (total - line_total)::DECIMAL(29, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'NO_LINES' WHEN total IS NULL THEN 'NO_TOTAL'
            ELSE 'MISMATCH' END AS problem
FROM sales
WHERE line_count = 0 OR total IS DISTINCT FROM line_total
