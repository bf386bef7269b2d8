SELECT fecha_registro::DATE - fecha_transaccion AS days_to_record, count(*) AS transactions
FROM (SELECT DISTINCT * FROM transaccion_tarjeta)
WHERE fecha_transaccion IS NOT NULL
GROUP BY days_to_record
