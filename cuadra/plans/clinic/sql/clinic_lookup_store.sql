WITH entries (table_name, lookup_column, lookup_value, id) AS (
    SELECT 'atencion', 'pac_run', pac_run::VARCHAR, ate_id FROM atencion
    UNION
    SELECT 'atencion', 'med_run', med_run::VARCHAR, ate_id FROM atencion
    UNION
    SELECT 'solicitud_examen', 'ate_id', ate_id::VARCHAR, nro_fila FROM solicitud_examen
    UNION
    SELECT 'solicitud_examen', 'examen_codigo', nullif(examen_codigo, ''), nro_fila
    FROM solicitud_examen
)
SELECT table_name, lookup_column, lookup_value,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM entries
GROUP BY ALL
