SELECT id_emp, id_supervisor FROM empleado WHERE id_supervisor NOT IN (SELECT id_emp FROM empleado)
