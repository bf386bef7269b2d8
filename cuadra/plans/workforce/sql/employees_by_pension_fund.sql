SELECT id_emp, concat(pnombre, ' ', appaterno) AS employee_name,
       a.nombre AS pension_fund, s.nombre AS insurer, sueldo_base, bono_jefatura
FROM empleado
JOIN catalogo a ON a.campo = 'id_afp' AND a.codigo = id_afp
JOIN catalogo s ON s.campo = 'id_salud' AND s.codigo = id_salud
WHERE activo = 'S' AND id_afp IN (210, 222)
ORDER BY pension_fund, sueldo_base DESC NULLS FIRST, id_emp
