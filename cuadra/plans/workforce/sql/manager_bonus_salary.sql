SELECT id_emp, concat(pnombre, ' ', appaterno, ' ', apmaterno) AS full_name,
       sueldo_base, bono_jefatura,
       (sueldo_base::DECIMAL(19, 2) + bono_jefatura)::DECIMAL(19, 2) AS simulated_salary
FROM empleado
WHERE activo = 'S' AND bono_jefatura IS NOT NULL
ORDER BY simulated_salary DESC NULLS FIRST, appaterno DESC NULLS FIRST, id_emp
