SELECT id_emp, count(DISTINCT id_asesoria) AS engagements
FROM asesoria
WHERE id_emp IS NOT NULL
GROUP BY id_emp
