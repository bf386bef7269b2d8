WITH current_statuses AS (
    SELECT id_emp, record.id_estado_civil AS status_code, count(*) AS records
    FROM (SELECT id_emp, unnest(historial_civil) AS record FROM empleado)
    WHERE record.fecha_termino IS NULL OR record.fecha_termino > DATE '2025-12-15'
    GROUP BY ALL
)
SELECT id_emp, status_code, concat(format('{:,}', numrun_emp), '-', dvrun_emp) AS rut,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
           concat(pnombre, ' ', appaterno, ' ', apmaterno), '[\pL\pN]+|[^\pL\pN]+')], '')
               AS full_name,
       year(fecha_contrato) AS hire_year,
       2025 - hire_year - (strftime(fecha_contrato, '%m%d') > '1215')::INTEGER AS tenure,
       coalesce(list_count(cargas), 0) * records AS dependants,
       left(s.nombre, 10) AS insurer, sueldo_base,
       if(upper(s.nombre) = 'FONASA', round(sueldo_base * 0.01), 0)::BIGINT AS insurer_bonus,
       round(sueldo_base::DECIMAL(24, 2) * if(tenure <= 10, 0.10, 0.15))::BIGINT AS seniority_bonus,
       a.nombre AS pension_fund, left(m.nombre, 8) AS marital_status
FROM empleado
JOIN current_statuses USING (id_emp)
JOIN catalogo s ON s.campo = 'id_salud' AND s.codigo = id_salud
JOIN catalogo a ON a.campo = 'id_afp' AND a.codigo = id_afp
JOIN catalogo m ON m.campo = 'id_estado_civil' AND m.codigo = status_code
ORDER BY numrun_emp, status_code
