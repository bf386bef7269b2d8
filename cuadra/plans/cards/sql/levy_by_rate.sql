WITH advances AS (
    SELECT t.monto_total_transaccion AS amount,
           coalesce(
               (SELECT list(porcentaje) FROM catalogo
                WHERE campo = 'tramo_aporte' AND t.monto_total_transaccion BETWEEN desde AND hasta),
               (SELECT list(porcentaje) FROM catalogo
                WHERE campo = 'tramo_aporte' AND desde = 600001)
           ) AS rates
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta) t
    JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = t.cod_tptran_tarjeta
    WHERE year(t.fecha_transaccion) = 2025 AND t.monto_total_transaccion IS NOT NULL
      AND k.nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo')
), rated AS (
    SELECT amount, if(len(rates) = 1, rates[1], NULL) AS rate FROM advances
)
SELECT rate, count(*) AS advances, min(amount) AS lowest_amount, max(amount) AS highest_amount,
       coalesce(sum(round(amount::DECIMAL(28, 2) * rate * 0.01)), 0)::BIGINT AS total_levy
FROM rated
GROUP BY rate
