WITH RECURSIVE checked AS (
    SELECT id_emp, nullif(id_supervisor, id_emp) AS supervisor,
           (pnombre <> '' AND fecha_contrato IS NOT NULL
            AND id_afp IN (SELECT codigo FROM catalogo WHERE campo = 'id_afp')
            AND id_salud IN (SELECT codigo FROM catalogo WHERE campo = 'id_salud')
           ) IS NOT TRUE AS faulty
    FROM empleado
), below (id_emp, status, stop) AS (
    SELECT id_emp,
           CASE WHEN faulty THEN 'INVALID' WHEN supervisor IS NULL THEN 'LOADED'
                ELSE 'SUPERVISOR_UNKNOWN' END,
           id_emp
    FROM checked
    WHERE faulty OR supervisor IS NULL OR supervisor NOT IN (SELECT id_emp FROM empleado)
    UNION ALL
    SELECT c.id_emp, if(status = 'INVALID', 'SUPERVISOR_REJECTED', status), stop
    FROM below JOIN checked c ON c.supervisor = below.id_emp AND NOT c.faulty
)
SELECT id_emp, coalesce(status, 'CYCLE') AS status,
       CASE WHEN below.status <> 'LOADED' THEN stop END AS blocked_by
FROM empleado
LEFT JOIN below USING (id_emp)
