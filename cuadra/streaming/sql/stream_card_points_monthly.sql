SELECT strftime(fecha_transaccion, '%m%Y') AS month_key, k.nombre AS transaction_type,
       count(*) AS transactions, coalesce(sum(monto_transaccion), 0)::DECIMAL(28, 2) AS amount,
       sum(CASE WHEN k.nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo') THEN 250
                WHEN k.nombre <> 'Compras Tiendas Retail o Asociadas' THEN 0
                WHEN monto_transaccion BETWEEN 20000 AND 50000 THEN 300
                WHEN monto_transaccion BETWEEN 50001 AND 100000 THEN 550
                WHEN monto_transaccion >= 100001 THEN 700
                ELSE 250 END)::BIGINT AS points
FROM (SELECT DISTINCT * FROM transaccion_tarjeta)
JOIN tarjeta_cliente USING (nro_tarjeta)
SEMI JOIN cliente USING (numrun)
JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = cod_tptran_tarjeta
WHERE fecha_transaccion IS NOT NULL
GROUP BY month_key, transaction_type
