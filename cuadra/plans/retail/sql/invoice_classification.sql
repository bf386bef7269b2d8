SELECT folio, lpad(nullif(rutcliente, ''), 10, '0') AS customer_rut,
       round(total)::BIGINT AS net_amount, strftime(fecha_venta, '%d/%m/%Y') AS invoice_date,
       CASE WHEN total <= 50000 THEN 'BAJO' WHEN total <= 100000 THEN 'MEDIO'
            WHEN total <= 200000 THEN 'ALTO' ELSE 'MUY ALTO' END AS amount_band,
       coalesce(
           MAP {1: 'EFECTIVO', 2: 'TARJETA DEBITO', 3: 'TARJETA CREDITO', 4: 'CHEQUE'}[codpago],
           'FORMA NO ESPECIFICADA') AS payment_method,
       round(total::DECIMAL(24, 2) * 1.19)::BIGINT AS gross_amount,
       strftime(fecha_venta, '%Y-%m') AS month_key
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
WHERE year(fecha_venta) = 2024
ORDER BY fecha_venta DESC, total DESC NULLS FIRST, folio
