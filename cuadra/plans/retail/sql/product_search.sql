SELECT id_producto, nombre_producto, b.nombre AS brand, c.nombre AS category,
       precio_unitario, stock_actual
FROM producto
JOIN catalogo b ON b.campo = 'id_marca' AND b.codigo = id_marca
JOIN catalogo c ON c.campo = 'id_categoria' AND c.codigo = id_categoria
WHERE regexp_matches(nombre_producto, 'Leche|Jugo|Agua')
ORDER BY stock_actual DESC NULLS FIRST, id_producto
