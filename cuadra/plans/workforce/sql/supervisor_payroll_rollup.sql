WITH RECURSIVE ending AS (
    SELECT id_emp, sueldo_base, []::BIGINT[] AS above
    FROM empleado
    WHERE id_supervisor IS NULL OR id_supervisor NOT IN (SELECT id_emp FROM empleado)
    UNION ALL
    SELECT e.id_emp, e.sueldo_base, list_prepend(ending.id_emp, above)
    FROM ending JOIN empleado e ON e.id_supervisor = ending.id_emp
)
SELECT id_emp, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS all_reports,
       max(steps) AS levels, coalesce(sum(sueldo_base), 0)::DECIMAL(28, 2) AS team_salary
FROM (
    SELECT unnest(above) AS id_emp, generate_subscripts(above, 1) AS steps, sueldo_base FROM ending
)
GROUP BY id_emp
