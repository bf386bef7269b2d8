WITH advances AS (
    SELECT strftime(t.fecha_transaccion, '%m%Y') AS month_key, k.nombre AS transaction_type,
           t.monto_total_transaccion::DECIMAL(28, 2) AS amount,
           t.nro_tarjeta IN (SELECT nro_tarjeta FROM tarjeta_cliente JOIN cliente USING (numrun))
               AS has_holder,
           coalesce(
               (SELECT list(porcentaje) FROM catalogo
                WHERE campo = 'tramo_aporte' AND t.monto_total_transaccion BETWEEN desde AND hasta),
               (SELECT list(porcentaje) FROM catalogo
                WHERE campo = 'tramo_aporte' AND desde = 600001)
           ) AS rates
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta) t
    JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = t.cod_tptran_tarjeta
    WHERE year(t.fecha_transaccion) = 2025
      AND k.nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo')
)
SELECT month_key, transaction_type, sum(amount)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(round(amount * rates[1] * 0.01)) FILTER (has_holder AND len(rates) = 1), 0)
           ::BIGINT AS total_levy
FROM advances
GROUP BY month_key, transaction_type
