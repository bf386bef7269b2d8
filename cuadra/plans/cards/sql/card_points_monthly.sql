WITH detail AS (
    SELECT strftime(fecha_transaccion, '%m%Y') AS month_key, monto_transaccion AS amount, points,
           transaction_type = 'Compras Tiendas Retail o Asociadas' AS purchase,
           transaction_type = 'Avance en Efectivo' AS advance,
           transaction_type = 'Súper Avance en Efectivo' AS super_advance
    FROM {{card_points_detail}}
)
SELECT month_key,
       coalesce(sum(amount) FILTER (purchase), 0)::DECIMAL(28, 2) AS purchase_amount,
       coalesce(sum(points) FILTER (purchase), 0)::BIGINT AS purchase_points,
       coalesce(sum(amount) FILTER (advance), 0)::DECIMAL(28, 2) AS advance_amount,
       coalesce(sum(points) FILTER (advance), 0)::BIGINT AS advance_points,
       coalesce(sum(amount) FILTER (super_advance), 0)::DECIMAL(28, 2) AS super_advance_amount,
       coalesce(sum(points) FILTER (super_advance), 0)::BIGINT AS super_advance_points
FROM detail
GROUP BY month_key
