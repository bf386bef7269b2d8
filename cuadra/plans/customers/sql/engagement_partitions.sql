SELECT year(fecha_termino) AS end_year, nullif(estado, '') AS estado, count(*) AS row_count,
       count(DISTINCT id_empresa) AS companies,
       min(id_empresa) AS min_company, max(id_empresa) AS max_company
FROM asesoria
GROUP BY 1, 2
