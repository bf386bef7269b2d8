SELECT day_no,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][day_no]
           AS weekday,
       count(DISTINCT ate_id) AS visits
FROM (SELECT ate_id, isodow(fecha_atencion) AS day_no FROM atencion)
WHERE day_no IS NOT NULL
GROUP BY day_no
