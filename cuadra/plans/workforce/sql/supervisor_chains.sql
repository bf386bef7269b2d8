WITH RECURSIVE below (id_emp, status, top_id, depth) AS (
    SELECT id_emp, if(id_supervisor IS NULL, 'ROOTED', 'BROKEN'), id_emp, 0::BIGINT
    FROM empleado
    WHERE id_supervisor IS NULL OR id_supervisor NOT IN (SELECT id_emp FROM empleado)
    UNION ALL
    SELECT e.id_emp, status, top_id, depth + 1
    FROM below JOIN empleado e ON e.id_supervisor = below.id_emp
)
SELECT id_emp, coalesce(status, 'CYCLE') AS status, top_id, depth
FROM empleado
LEFT JOIN below USING (id_emp)
