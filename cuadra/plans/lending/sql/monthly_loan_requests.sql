SELECT strftime(fecha_solic_cred, '%Y-%m') AS month_key, count(*) AS loans,
       coalesce(sum(monto_solicitado), 0)::DECIMAL(28, 2) AS requested
FROM credito_cliente
GROUP BY month_key
ORDER BY month_key NULLS LAST
