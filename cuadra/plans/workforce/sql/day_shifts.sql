SELECT codigo AS id_turno, nombre AS shift_name, hora_inicio, hora_fin,
       (SELECT count(*) FROM empleado e WHERE e.id_turno = codigo) AS employees
FROM catalogo
WHERE campo = 'id_turno' AND hora_inicio BETWEEN '06:00' AND '14:59'
ORDER BY hora_inicio, id_turno
