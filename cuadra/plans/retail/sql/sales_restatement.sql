WITH originals AS (
    SELECT date_trunc('month', fecha_venta) AS month, count(*) AS sales, sum(total) AS revenue
    FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision)
    GROUP BY month
), valid AS (
    SELECT date_trunc('month', fecha_venta) AS month, count(*) AS sales, sum(total) AS revenue
    FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
    GROUP BY month
)
SELECT strftime(month, '%m/%Y') AS month_key,
       coalesce(originals.sales, 0) AS first_count,
       coalesce(originals.revenue, 0)::DECIMAL(28, 2) AS first_revenue,
       coalesce(valid.sales, 0) AS restated_count,
       coalesce(valid.revenue, 0)::DECIMAL(28, 2) AS restated_revenue
FROM originals
FULL JOIN valid USING (month)
WHERE month IS NOT NULL
ORDER BY month
