SELECT folio, round(total::DECIMAL(24, 2) * 1.19)::BIGINT AS gross_amount,
       gross_amount - 2 * (gross_amount // 3) AS first_payment, gross_amount // 3 AS other_payments
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
WHERE total > 0
