SELECT id_categoria_emp, id_sucursal, c.nombre AS category, b.nombre AS branch,
       count(*) AS employees,
       (((sum(sueldo_base) * 100)::HUGEINT + 50 * count(sueldo_base))
        // (100 * count(sueldo_base)))::BIGINT AS avg_salary,
       max(sueldo_base) AS max_salary, min(sueldo_base) AS min_salary,
       sum(sueldo_base)::DECIMAL(28, 2) AS total_salary
FROM empleado
JOIN catalogo c ON c.campo = 'id_categoria_emp' AND c.codigo = id_categoria_emp
JOIN catalogo b ON b.campo = 'id_sucursal' AND b.codigo = id_sucursal
GROUP BY id_categoria_emp, id_sucursal, category, branch
HAVING sum(sueldo_base) > 700000 * count(sueldo_base)
ORDER BY avg(sueldo_base) DESC, id_categoria_emp, id_sucursal
