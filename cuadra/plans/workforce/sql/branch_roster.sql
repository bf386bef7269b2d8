SELECT id_emp, id_sucursal, sueldo_base, appaterno
FROM empleado
ORDER BY id_sucursal NULLS LAST, sueldo_base DESC NULLS FIRST, appaterno NULLS LAST, id_emp
