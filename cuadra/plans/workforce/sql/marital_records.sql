SELECT id_emp, k.codigo AS id_estado_civil, k.nombre AS marital_status, count(*) AS current_records
FROM (SELECT id_emp, unnest(historial_civil) AS record FROM empleado)
JOIN catalogo k ON k.campo = 'id_estado_civil' AND k.codigo = record.id_estado_civil
WHERE record.fecha_termino IS NULL OR record.fecha_termino > DATE '2025-12-15'
GROUP BY ALL
