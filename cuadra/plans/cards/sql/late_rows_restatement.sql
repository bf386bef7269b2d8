WITH detail AS (
    SELECT strftime(fecha_transaccion, '%m%Y') AS month_key, points,
           date_trunc('month', fecha_registro) > date_trunc('month', fecha_transaccion) AS late
    FROM {{card_points_detail}}
    JOIN (SELECT DISTINCT nro_tarjeta, nro_transaccion, fecha_registro FROM transaccion_tarjeta)
        USING (nro_tarjeta, nro_transaccion)
)
SELECT month_key,
       count(*) FILTER (NOT late) AS closed_count,
       coalesce(sum(points) FILTER (NOT late), 0)::BIGINT AS closed_points,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(points) FILTER (late), 0)::BIGINT AS late_points,
       sum(points)::BIGINT AS restated_points
FROM detail
GROUP BY month_key
