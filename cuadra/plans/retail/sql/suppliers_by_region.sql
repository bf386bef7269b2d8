SELECT nro_cliente, empresa.nombre AS supplier_name, r.nombre AS region_name, telefono, mail
FROM cliente
JOIN catalogo r ON r.campo = 'id_region' AND r.codigo = id_region
WHERE r.nombre IN ('Región de Altavela', 'Región del Cierzal')
  AND nro_cliente IN (SELECT id_proveedor FROM producto)
ORDER BY region_name, supplier_name NULLS LAST, nro_cliente
