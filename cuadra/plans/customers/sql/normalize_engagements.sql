WITH distinct_rows AS (
    SELECT DISTINCT id_asesoria, id_empresa, id_emp, fecha_termino, nullif(estado, '') AS estado
    FROM asesoria
), engagements AS (
    SELECT id_asesoria,
           nullif(concat_ws(',',
               CASE WHEN count(DISTINCT [id_empresa]) > 1 THEN 'id_empresa' END,
               CASE WHEN count(DISTINCT [fecha_termino]) > 1 THEN 'fecha_termino' END,
               CASE WHEN count(DISTINCT [estado]) > 1 THEN 'estado' END), '') AS conflicts,
           min(id_empresa) AS company, min(fecha_termino) AS ended, min(estado) AS state,
           count(*) AS source_rows, count(id_emp) AS with_adviser
    FROM distinct_rows
    GROUP BY id_asesoria
)
SELECT id_asesoria, conflicts IS NULL AS loaded, conflicts,
       CASE WHEN loaded THEN company END AS id_empresa,
       CASE WHEN loaded THEN ended END AS fecha_termino,
       CASE WHEN loaded THEN state END AS estado,
       source_rows, if(loaded, with_adviser, 0) AS advisers
FROM engagements
