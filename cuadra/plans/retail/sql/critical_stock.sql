SELECT id_producto, nombre_producto, stock_actual, stock_minimo,
       CASE WHEN stock_actual <= stock_minimo THEN '🟥 CRÍTICO'
            WHEN 2 * stock_actual <= 3 * stock_minimo THEN '🟨 BAJO'
            ELSE '🟩 NORMAL' END AS stock_status
FROM producto
WHERE stock_actual <= 2 * stock_minimo
ORDER BY stock_actual, id_producto
