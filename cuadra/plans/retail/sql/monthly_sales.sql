SELECT strftime(fecha_venta, '%m/%Y') AS month_key, count(*) AS sale_count,
       sum(total)::DECIMAL(28, 2) AS revenue,
       (sign(sum(total)) * (((abs(sum(total)) * 200)::HUGEINT + count(total)) // (2 * count(total)))
        * 0.01)::DECIMAL(18, 2) AS avg_sale,
       max(total) AS max_sale, min(total) AS min_sale
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
WHERE fecha_venta BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
GROUP BY month_key
ORDER BY month_key DESC
