SELECT id_tipo_propiedad, k.nombre AS property_type, count(nro_propiedad) AS properties,
       avg(valor_arriendo::DOUBLE) AS avg_rent, avg(superficie::DOUBLE) AS avg_area,
       avg(valor_arriendo::DOUBLE / nullif(superficie, 0)) AS rent_per_m2,
       CASE WHEN rent_per_m2 > 10000 THEN 'Alto' WHEN rent_per_m2 >= 5000 THEN 'Medio'
            ELSE 'Económico' END AS price_class
FROM (SELECT unnest(propiedades, recursive := true) FROM cliente)
JOIN catalogo k ON k.campo = 'id_tipo_propiedad' AND k.codigo = id_tipo_propiedad
GROUP BY id_tipo_propiedad, property_type
HAVING rent_per_m2 > 1000
ORDER BY rent_per_m2 DESC, id_tipo_propiedad
