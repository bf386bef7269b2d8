WITH brackets AS (
    SELECT desde, hasta, porcentaje FROM catalogo WHERE campo = 'tramo_aporte' AND desde <= hasta
), starts (starts_at, start_included) AS (
    SELECT desde, true FROM brackets UNION SELECT hasta, false FROM brackets UNION SELECT NULL, NULL
), intervals AS (
    SELECT row_number() OVER (ORDER BY starts_at NULLS FIRST, start_included DESC) - 1
               AS interval_no,
           starts_at, start_included, count(desde)::INTEGER AS brackets,
           CASE WHEN count(desde) = 1 THEN max(porcentaje) END AS rate
    FROM starts
    LEFT JOIN brackets
        ON desde <= starts_at AND (starts_at < hasta OR starts_at = hasta AND start_included)
    GROUP BY starts_at, start_included
), advances AS (
    SELECT DISTINCT nro_tarjeta, nro_transaccion, monto_total_transaccion AS amount
    FROM transaccion_tarjeta
    WHERE year(fecha_transaccion) = 2025 AND monto_total_transaccion IS NOT NULL
      AND cod_tptran_tarjeta IN (
          SELECT codigo FROM catalogo
          WHERE campo = 'cod_tptran_tarjeta'
            AND nombre IN ('Avance en Efectivo', 'Súper Avance en Efectivo'))
), located AS (
    SELECT amount, (
        SELECT count(*) FROM starts
        WHERE starts_at < amount OR starts_at = amount AND start_included
    ) AS interval_no
    FROM advances
)
SELECT intervals.*,
       CASE brackets WHEN 0 THEN 'GAP' WHEN 1 THEN 'COVERED' ELSE 'OVERLAP' END AS status,
       count(amount) AS advances, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM intervals
LEFT JOIN located USING (interval_no)
GROUP BY ALL
ORDER BY interval_no
