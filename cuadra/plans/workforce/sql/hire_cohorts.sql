SELECT id_emp, concat(pnombre, ' ', appaterno) AS employee_name, fecha_contrato, sueldo_base,
       CASE WHEN year(fecha_contrato) <= 2019 THEN 'Antiguo'
            WHEN year(fecha_contrato) <= 2021 THEN 'Medio' ELSE 'Nuevo' END AS cohort
FROM empleado
WHERE year(fecha_contrato) BETWEEN 2018 AND 2022 AND sueldo_base BETWEEN 500000 AND 750000
ORDER BY fecha_contrato, id_emp
