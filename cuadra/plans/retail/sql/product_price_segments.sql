SELECT id_producto, c.nombre AS category, nombre_producto, b.nombre AS brand,
       precio_unitario, stock_actual, if(precio_unitario < 1000, 'ECONÓMICO', 'MEDIO') AS segment
FROM producto
JOIN catalogo b ON b.campo = 'id_marca' AND b.codigo = id_marca
JOIN catalogo c ON c.campo = 'id_categoria' AND c.codigo = id_categoria
WHERE contains(c.nombre, 'Lácteos') AND precio_unitario BETWEEN 400 AND 1500
ORDER BY precio_unitario DESC, id_producto
