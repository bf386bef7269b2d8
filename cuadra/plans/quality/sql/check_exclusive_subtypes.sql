WITH memberships AS (
    SELECT id_emp, 'medico' AS subtype FROM empleado WHERE medico IS NOT NULL
    UNION ALL SELECT id_emp, 'profesional' FROM empleado WHERE profesional IS NOT NULL
    UNION ALL SELECT id_emp, 'vendedor' FROM empleado WHERE vendedor IS NOT NULL
)
SELECT id_emp, count(*) AS subtype_count, string_agg(subtype, ',' ORDER BY subtype) AS subtypes
FROM memberships
GROUP BY id_emp
HAVING count(*) > 1
