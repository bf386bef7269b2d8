SELECT id_producto,
       replace(format('${:,}', round(precio_unitario)::BIGINT), '$-', '-$') AS price,
       if(precio_unitario < 0, '-', '')
           || replace(format('${:,}', trunc(abs(precio_unitario))::BIGINT), ',', '.')
           || ',' || right(precio_unitario::VARCHAR, 2) AS local_price,
       if(valorcompradolar < 0, '-', '') || format('US${:,}', trunc(abs(valorcompradolar))::BIGINT)
           || right(valorcompradolar::VARCHAR, 3) AS cost
FROM producto
