WITH shoes AS (
    SELECT *, valorcompradolar::DECIMAL(24, 2) * 950 AS cost, (cost * 100)::HUGEINT AS cost_cents,
           ((precio_unitario - cost) * 100)::HUGEINT AS gain_cents
    FROM producto
    WHERE contains(upper(nombre_producto), 'ZAPATO') AND upper(procedencia) = 'I'
      AND coalesce(stock_actual, 0) >= 0
)
SELECT id_producto, nombre_producto,
       coalesce(if(cost < 0, '$-', '$') || format('{:,}', trunc(abs(valorcompradolar))::BIGINT)
                || right(valorcompradolar::VARCHAR, 3), 'Sin registro') AS usd_text,
       cost::DECIMAL(22, 2) AS peso_cost,
       coalesce(format('${:,}', round(cost)::BIGINT), 'No convertible') AS peso_text,
       stock_actual,
       CASE WHEN stock_actual > 100 THEN 'Stock óptimo'
            WHEN stock_actual > 60 THEN 'Stock adecuado'
            WHEN stock_actual >= 40 THEN 'Reabastecer pronto'
            WHEN stock_actual > 0 THEN ' ¡ALERTA stock muy bajo!'
            WHEN stock_actual = 0 THEN 'STOCK AGOTADO'
            ELSE ' Sin datos de stock' END AS stock_alert,
       (precio_unitario::DECIMAL(24, 2)
        * CASE WHEN stock_actual > 100 THEN 0.85 WHEN stock_actual > 80 THEN 0.90
               WHEN stock_actual < 20 THEN 1.10 ELSE 1 END)::DECIMAL(22, 4) AS final_price,
       (sign(gain_cents) * sign(cost_cents)
        * ((20000 * abs(gain_cents) + abs(cost_cents)) // nullif(2 * abs(cost_cents), 0))
        * 0.01)::DECIMAL(22, 2) AS margin_pct
FROM shoes
ORDER BY id_producto DESC
