SELECT nro_tarjeta, cupo_disponible_compra AS available_limit, cupo_anio_pasado AS last_year_limit,
       (cupo_disponible_compra::DECIMAL(19, 2) - cupo_anio_pasado)::DECIMAL(19, 2) AS limit_change,
       'CLP' AS currency
FROM tarjeta_cliente
