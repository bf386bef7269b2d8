SELECT coalesce(max(visits), 0) AS max_visits
FROM (
    SELECT count(DISTINCT ate_id) AS visits
    FROM atencion WHERE year(fecha_atencion) = 2024 GROUP BY med_run
)
