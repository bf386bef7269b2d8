WITH patients AS (
    SELECT numrun,
           pnombre <> '' AND fecha_nacimiento IS NOT NULL AND sexo IN ('M', 'F', 'O')
           AND codcomuna IN (SELECT codigo FROM catalogo WHERE campo = 'codcomuna') AS sound
    FROM cliente WHERE empresa IS NULL
), doctors AS (
    SELECT numrun_emp,
           pnombre <> '' AND fecha_contrato IS NOT NULL
           AND medico.esp_id IN (SELECT codigo FROM catalogo WHERE campo = 'esp_id')
           AND id_afp IN (SELECT codigo FROM catalogo WHERE campo = 'id_afp')
           AND id_salud IN (SELECT codigo FROM catalogo WHERE campo = 'id_salud') AS sound
    FROM empleado WHERE medico IS NOT NULL
), visits AS (
    SELECT fecha_pago, tipo_pago,
           fecha_atencion IS NOT NULL AND tipo_atencion IN ('general', 'urgencia', 'preventiva')
           AND abs(monto) < 100000000
           AND pac_run IN (SELECT numrun FROM patients WHERE sound)
           AND med_run IN (SELECT numrun_emp FROM doctors WHERE sound) AS sound
    FROM (SELECT DISTINCT * FROM atencion)
), counts (table_name, rows_in, loaded) AS (
    SELECT 'paciente', count(*), count(*) FILTER (sound) FROM patients
    UNION ALL SELECT 'medico', count(*), count(*) FILTER (sound) FROM doctors
    UNION ALL SELECT 'atencion', count(*), count(*) FILTER (sound) FROM visits
    UNION ALL
    SELECT 'pago', count(*),
           count(*) FILTER (sound AND tipo_pago IN ('efectivo', 'tarjeta', 'convenio'))
    FROM visits WHERE fecha_pago IS NOT NULL
)
SELECT *, rows_in - loaded AS rejected FROM counts
