WITH accepted AS MATERIALIZED (
    SELECT table_name AS tabla, nro_fila FROM {{plant_maintenance_load}} WHERE loaded
), masters AS (
    SELECT DISTINCT * FROM maestro_planta SEMI JOIN accepted USING (tabla, nro_fila)
), orders AS (
    SELECT *, nullif(
        fecha_orden - lag(fecha_orden) OVER (PARTITION BY id_maquina ORDER BY fecha_orden), 0) AS gap
    FROM (SELECT DISTINCT * FROM orden_mantencion)
    WHERE fecha_orden <= DATE '2025-12-15'
      AND nro_fila IN (SELECT nro_fila FROM accepted WHERE tabla = 'orden_mantencion')
)
SELECT m.id_maquina, m.nombre AS nombre_maquina, t.nombre AS nombre_tipo,
       count(id_orden) AS order_count, max(fecha_orden) AS last_order,
       DATE '2025-12-15' - max(fecha_orden) AS days_since, max(gap) AS longest_gap,
       (((200 * sum(gap) + count(gap)) // nullif(2 * count(gap), 0))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS mean_gap
FROM masters m
JOIN masters t ON t.tabla = 'tipo_maquina' AND t.id_tipo_maquina = m.id_tipo_maquina
LEFT JOIN orders o ON o.id_maquina = m.id_maquina
WHERE m.tabla = 'maquina'
GROUP BY 1, 2, 3
