SELECT date_trunc('year', fecha_inscripcion)::DATE AS year_start, count(*) AS customers,
       year(year_start) AS signup_year, 2025 - signup_year AS years_ago
FROM cliente
GROUP BY year_start
