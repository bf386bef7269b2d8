WITH late AS (
    SELECT v.*, c.dvrun, k.nombre AS specialty,
           regexp_extract_all(concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno),
                              '[\pL\pN]+|[^\pL\pN]+') AS name_runs,
           date_sub('year', c.fecha_nacimiento, v.fecha_pago) AS age
    FROM (SELECT DISTINCT * FROM atencion) v
    JOIN cliente c ON c.numrun = v.pac_run
    JOIN catalogo k ON k.campo = 'esp_id' AND k.codigo = v.esp_id
    WHERE year(v.fecha_pago) = 2024 AND v.fecha_pago > v.fecha_venc_pago
)
SELECT ate_id, pac_run, dvrun,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN name_runs], '') AS patient_name,
       fecha_venc_pago, fecha_pago, fecha_pago - fecha_venc_pago AS days_late, specialty,
       round(days_late
           * CASE WHEN specialty = 'Medicina General' THEN 1100
                  WHEN specialty IN ('Cirugía General', 'Dermatología') THEN 1200
                  WHEN specialty = 'Ortopedia y Traumatología' THEN 1300
                  WHEN specialty IN ('Inmunología', 'Otorrinolaringología') THEN 1700
                  WHEN specialty IN ('Fisiatría', 'Medicina Interna') THEN 1900
                  WHEN specialty = 'Psiquiatría Adultos' THEN 2000
                  WHEN specialty IN ('Cirugía Digestiva', 'Reumatología') THEN 2300
                  ELSE 1000 END
           * CASE WHEN age >= 85 THEN 0.75 WHEN age >= 75 THEN 0.80 WHEN age >= 65 THEN 0.85
                  ELSE 1 END
       )::BIGINT AS fine
FROM late
