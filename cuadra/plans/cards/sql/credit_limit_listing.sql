SELECT nro_tarjeta, concat(numrun, '-', dvrun) AS rut,
       date_sub('year', fecha_nacimiento, DATE '2025-12-15') AS age,
       replace(format('${:,}', round(cupo_disponible_compra)::BIGINT), '$-', '-$')
           AS available_limit,
       k.nombre AS customer_type,
       replace(format('${:,}', round(cupo_anio_pasado)::BIGINT), '$-', '-$') AS last_year_limit
FROM tarjeta_cliente
JOIN cliente USING (numrun)
LEFT JOIN catalogo k ON k.campo = 'cod_tipo_cliente' AND k.codigo = cod_tipo_cliente
ORDER BY age NULLS LAST, nro_tarjeta
