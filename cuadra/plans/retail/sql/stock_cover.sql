SELECT id_producto, stock_actual, stock_minimo, stock_actual / nullif(stock_minimo, 0) AS cover
FROM producto
