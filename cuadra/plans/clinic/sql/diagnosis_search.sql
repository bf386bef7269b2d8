SELECT DISTINCT ate_id, pac_run, fecha_atencion
FROM atencion
WHERE diagnostico ILIKE 'cu%' OR diagnostico ILIKE '%RECAÍDA%' OR diagnostico ILIKE '%en estudio'
