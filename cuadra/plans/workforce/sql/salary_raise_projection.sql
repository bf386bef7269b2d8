SELECT id_emp, concat(pnombre, ' ', appaterno, ' ', apmaterno) AS full_name, sueldo_base,
       '8%' AS raise_pct, round(sueldo_base * 1.08)::BIGINT AS simulated_salary
FROM empleado
WHERE sueldo_base BETWEEN 550000 AND 800000
ORDER BY sueldo_base, id_emp
