SELECT numrun, nro_tarjeta, nro_transaccion, fecha_transaccion, points,
       sum(points) OVER so_far::BIGINT AS balance
FROM {{card_points_detail}}
WINDOW so_far AS (PARTITION BY numrun ORDER BY fecha_transaccion, nro_tarjeta, nro_transaccion)
