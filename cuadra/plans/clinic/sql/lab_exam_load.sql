WITH visits AS (
    SELECT ate_id FROM atencion
    WHERE fecha_atencion IS NOT NULL AND tipo_atencion IN ('general', 'urgencia', 'preventiva')
      AND abs(monto) < 100000000
      AND pac_run IN (
          SELECT numrun FROM cliente
          WHERE empresa IS NULL AND pnombre <> '' AND fecha_nacimiento IS NOT NULL
            AND sexo IN ('M', 'F', 'O')
            AND codcomuna IN (SELECT codigo FROM catalogo WHERE campo = 'codcomuna'))
      AND med_run IN (
          SELECT numrun_emp FROM empleado
          WHERE pnombre <> '' AND fecha_contrato IS NOT NULL
            AND medico.esp_id IN (SELECT codigo FROM catalogo WHERE campo = 'esp_id')
            AND id_afp IN (SELECT codigo FROM catalogo WHERE campo = 'id_afp')
            AND id_salud IN (SELECT codigo FROM catalogo WHERE campo = 'id_salud'))
), checked_exams AS (
    SELECT nro_fila, codigo, concat_ws(',',
        CASE WHEN '' IN (coalesce(codigo, ''), coalesce(nombre, ''), coalesce(tipo_muestra, ''))
             THEN 'MISSING' END,
        CASE WHEN length(codigo) > 10 OR length(nombre) > 100 OR length(tipo_muestra) > 50
               OR length(condiciones_preparacion) > 200 THEN 'TOO_LONG' END) AS faults
    FROM examen_laboratorio
), exams AS (
    SELECT nro_fila, codigo,
           CASE WHEN faults <> '' THEN faults
                WHEN row_number() OVER (PARTITION BY codigo, faults ORDER BY nro_fila) > 1
                THEN 'DUPLICATE' END AS reasons
    FROM checked_exams
), requests AS (
    SELECT DISTINCT nro_fila, nullif(concat_ws(',',
        CASE WHEN ate_id IS NULL OR coalesce(examen_codigo, '') = '' OR fecha_solicitud IS NULL
             THEN 'MISSING' END,
        CASE WHEN length(examen_codigo) > 10 THEN 'TOO_LONG' END,
        CASE WHEN ate_id IS NOT NULL AND ate_id NOT IN (FROM visits) THEN 'NO_VISIT' END,
        CASE WHEN examen_codigo <> ''
              AND examen_codigo NOT IN (SELECT codigo FROM exams WHERE exams.reasons IS NULL)
             THEN 'NO_EXAM' END), '') AS reasons
    FROM solicitud_examen
)
SELECT 'examen_laboratorio' AS table_name, nro_fila, reasons IS NULL AS loaded, reasons,
       NULL::BIGINT AS request_id
FROM exams
UNION ALL
SELECT 'solicitud_examen', nro_fila, reasons IS NULL, reasons,
       CASE WHEN reasons IS NULL THEN row_number() OVER (PARTITION BY reasons ORDER BY nro_fila) END
FROM requests
