SELECT id_emp, id_categoria_emp, sueldo_base
FROM empleado
WHERE sueldo_base > (SELECT avg(sueldo_base) FROM empleado)
