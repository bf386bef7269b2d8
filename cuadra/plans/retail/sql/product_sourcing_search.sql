SELECT id_producto, nombre_producto, empresa.nombre AS supplier_name, r.nombre AS region_name,
       precio_unitario, stock_actual
FROM producto
JOIN cliente ON nro_cliente = id_proveedor
JOIN catalogo r ON r.campo = 'id_region' AND r.codigo = id_region
WHERE regexp_matches(nombre_producto, 'Leche|Yogurt') AND precio_unitario BETWEEN 400 AND 1000
  AND stock_actual > 10 AND id_region IN (1, 2)
ORDER BY precio_unitario, id_producto
