SELECT c.numrun, c.dvrun, t.nro_tarjeta, t.nro_transaccion, t.fecha_transaccion,
       k.nombre AS transaction_type, t.monto_transaccion,
       CASE WHEN k.nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo') THEN 250
            WHEN k.nombre <> 'Compras Tiendas Retail o Asociadas' THEN 0
            WHEN t.monto_transaccion BETWEEN 20000 AND 50000 THEN 300
            WHEN t.monto_transaccion BETWEEN 50001 AND 100000 THEN 550
            WHEN t.monto_transaccion >= 100001 THEN 700
            ELSE 250 END::BIGINT AS points
FROM (SELECT DISTINCT * FROM transaccion_tarjeta) t
JOIN tarjeta_cliente USING (nro_tarjeta)
JOIN cliente c USING (numrun)
JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = t.cod_tptran_tarjeta
WHERE year(t.fecha_transaccion) = 2025
