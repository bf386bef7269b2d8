WITH accepted AS MATERIALIZED (
    SELECT table_name, nro_fila FROM {{lab_exam_load}} WHERE loaded
), exams AS (
    FROM examen_laboratorio
    WHERE nro_fila IN (SELECT nro_fila FROM accepted WHERE table_name = 'examen_laboratorio')
), asked AS (
    SELECT DISTINCT nro_fila, examen_codigo, fecha_solicitud,
           fecha_resultado - fecha_solicitud AS days,
           CASE WHEN fecha_resultado < fecha_solicitud THEN 'misdated'
                WHEN fecha_resultado <= DATE '2025-12-15' THEN 'answered'
                ELSE 'pending' END AS state
    FROM solicitud_examen
    WHERE fecha_solicitud <= DATE '2025-12-15'
      AND nro_fila IN (SELECT nro_fila FROM accepted WHERE table_name = 'solicitud_examen')
)
SELECT examen_codigo, date_trunc('month', fecha_solicitud)::DATE AS month_start,
       nombre AS exam_name, count(*) AS requests,
       count(*) FILTER (state = 'answered') AS answered,
       count(*) FILTER (state = 'pending') AS pending,
       count(*) FILTER (state = 'misdated') AS misdated,
       quantile_disc(days, 0.5) FILTER (state = 'answered') AS median_days,
       quantile_disc(days, 0.9) FILTER (state = 'answered') AS p90_days,
       min(fecha_solicitud) FILTER (state = 'pending') AS oldest_pending
FROM asked JOIN exams ON codigo = examen_codigo
GROUP BY ALL
