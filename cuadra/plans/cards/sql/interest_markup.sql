SELECT k.nombre AS transaction_type, count(markup) AS transactions, avg(markup) AS mean_markup
FROM (
    SELECT DISTINCT *, monto_total_transaccion::DOUBLE / nullif(monto_transaccion, 0) AS markup
    FROM transaccion_tarjeta
)
JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = cod_tptran_tarjeta
GROUP BY k.nombre
