SELECT id_producto, id_proveedor, empresa.nombre AS supplier_name, r.nombre AS region_name
FROM producto
LEFT JOIN cliente ON nro_cliente = id_proveedor
LEFT JOIN catalogo r ON r.campo = 'id_region' AND r.codigo = id_region
