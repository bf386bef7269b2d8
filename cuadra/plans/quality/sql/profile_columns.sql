WITH engagements AS (
    SELECT * REPLACE (nullif(estado, '') AS estado) FROM asesoria
), companies AS (
    SELECT numrun, nullif(empresa.nombre, '') AS nombre, empresa.fecha_inicio_actividades,
           empresa.iva_declarado
    FROM cliente WHERE empresa IS NOT NULL
), wide AS (
    SELECT 'asesoria' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR}
    FROM engagements
    UNION ALL BY NAME
    SELECT 'empresa' AS table_name,
           {row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR}
    FROM companies
)
SELECT table_name, column_name, figures.*
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE figures)
