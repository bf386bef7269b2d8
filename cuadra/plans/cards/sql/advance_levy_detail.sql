WITH advances AS (
    SELECT c.numrun, c.dvrun, t.nro_tarjeta, t.nro_transaccion, t.fecha_transaccion,
           k.nombre AS transaction_type, t.monto_total_transaccion,
           coalesce(
               (SELECT list(porcentaje) FROM catalogo
                WHERE campo = 'tramo_aporte' AND t.monto_total_transaccion BETWEEN desde AND hasta),
               (SELECT list(porcentaje) FROM catalogo
                WHERE campo = 'tramo_aporte' AND desde = 600001)
           ) AS rates
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta) t
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente c USING (numrun)
    JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = t.cod_tptran_tarjeta
    WHERE year(t.fecha_transaccion) = 2025
      AND k.nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo')
)
SELECT * EXCLUDE (rates),
       if(len(rates) = 1, round(monto_total_transaccion::DECIMAL(28, 2) * rates[1] * 0.01), NULL)
           ::BIGINT AS levy
FROM advances
