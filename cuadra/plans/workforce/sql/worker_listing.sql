WITH workers AS (
    SELECT e.*, c.nombre AS stored_city,
           [array_to_string([upper(w[1]) || lower(w[2:])
                             FOR w IN regexp_extract_all(t, '[\pL\pN]+|[^\pL\pN]+')], '')
            FOR t IN [concat(pnombre, ' ', appaterno, ' ', apmaterno), c.nombre, k.nombre]]
                AS titles
    FROM empleado e
    JOIN catalogo c ON c.campo = 'codcomuna' AND c.codigo = codcomuna
    JOIN catalogo k ON k.campo = 'id_categoria_emp' AND k.codigo = id_categoria_emp
    WHERE sueldo_base BETWEEN 650000 AND 3000000
)
SELECT id_emp, concat(numrun_emp, '-', dvrun_emp) AS rut,
       titles[1] AS full_name, titles[2] AS city, titles[3] AS worker_type,
       format('${:,}', round(sueldo_base)::BIGINT) AS salary
FROM workers
ORDER BY stored_city DESC, sueldo_base, id_emp
