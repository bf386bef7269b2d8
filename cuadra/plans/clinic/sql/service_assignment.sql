WITH workload AS (
    SELECT med_run, count(DISTINCT ate_id) AS visits
    FROM atencion WHERE year(fecha_atencion) = 2024 GROUP BY med_run
), selected AS (
    SELECT id_emp, upper(k.nombre) AS unit, concat(numrun_emp, '-', dvrun_emp) AS rut,
           concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno) AS doctor_name,
           coalesce(w.visits, 0) AS visits,
           'Servicio de Atención Primaria de Urgencia (SAPU)' AS primary_care,
           'Hospitales del área de la Salud Pública' AS hospital
    FROM empleado
    JOIN catalogo k ON k.campo = 'uni_id' AND k.codigo = medico.uni_id
    LEFT JOIN workload w ON w.med_run = numrun_emp
    WHERE coalesce(w.visits, 0) < (SELECT max(visits) FROM workload)
)
SELECT id_emp, unit, rut, doctor_name, visits,
       CASE WHEN regexp_matches(unit, 'ADULTO|AMBULATORIA') THEN primary_care
            WHEN contains(unit, 'URGENCIA') THEN if(visits <= 3, primary_care, hospital)
            WHEN regexp_matches(unit, 'CARDIOLOGÍA|ONCOLÓGICA') THEN hospital
            WHEN contains(unit, 'CIRUGÍA') THEN if(visits <= 3, primary_care, hospital)
            WHEN contains(unit, 'CRÍTICO') THEN hospital
            WHEN regexp_matches(unit, 'PSIQUIATRÍA|SALUD MENTAL')
                THEN 'Centros de Salud Familiar (CESFAM)'
            WHEN contains(unit, 'TRAUMATOLOGÍA') THEN if(visits <= 3, primary_care, hospital)
            ELSE 'Por determinar - Unidad no reconocida' END AS destination
FROM selected
