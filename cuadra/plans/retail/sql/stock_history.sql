SELECT id_producto, stock_actual, stock_minimo, DATE '2025-12-15' AS counted_on FROM producto
