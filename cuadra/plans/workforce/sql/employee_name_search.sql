SELECT id_emp, concat(pnombre, ' ', appaterno, ' ', apmaterno) AS full_name,
       sueldo_base, fecha_contrato
FROM empleado
WHERE activo = 'S' AND pnombre[1] IN ('M', 'A') AND appaterno[-1] = 'z'
ORDER BY pnombre, appaterno, id_emp
