SELECT DISTINCT ate_id,
       CASE WHEN pac_run IS NULL OR med_run IS NULL OR fecha_atencion IS NULL OR monto IS NULL
              OR coalesce(tipo_atencion, '') = '' THEN 'MISSING_VALUE'
            WHEN tipo_atencion NOT IN ('general', 'urgencia', 'preventiva') THEN 'BAD_TYPE'
            WHEN abs(monto) >= 100000000 THEN 'AMOUNT_TOO_LARGE'
            WHEN pac_run NOT IN (SELECT numrun FROM cliente) THEN 'UNKNOWN_PATIENT'
            WHEN med_run NOT IN (SELECT numrun_emp FROM empleado WHERE medico IS NOT NULL)
                THEN 'UNKNOWN_DOCTOR'
            ELSE 'ACCEPTED' END AS status
FROM atencion
