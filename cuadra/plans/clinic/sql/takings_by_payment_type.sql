SELECT strftime(fecha_pago, '%Y-%m') AS month_key,
       coalesce(sum(monto) FILTER (tipo_pago = 'efectivo'), 0)::DECIMAL(28, 2) AS efectivo,
       coalesce(sum(monto) FILTER (tipo_pago = 'tarjeta'), 0)::DECIMAL(28, 2) AS tarjeta,
       coalesce(sum(monto) FILTER (tipo_pago = 'convenio'), 0)::DECIMAL(28, 2) AS convenio
FROM (SELECT DISTINCT * FROM atencion)
WHERE fecha_pago IS NOT NULL
GROUP BY month_key
