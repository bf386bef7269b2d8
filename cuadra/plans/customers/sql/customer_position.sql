WITH loans AS (
    SELECT nro_cliente, count(*) AS credits, sum(monto_solicitado) AS requested
    FROM credito_cliente GROUP BY nro_cliente
), balances AS (
    SELECT nro_cliente, sum(saldo_por_pagar) AS balance
    FROM (SELECT DISTINCT * FROM cuota_credito) JOIN credito_cliente USING (nro_solic_credito)
    GROUP BY nro_cliente
), held AS (
    SELECT numrun, count(*) AS cards FROM tarjeta_cliente GROUP BY numrun
), spending AS (
    SELECT numrun, count(*) AS transactions, sum(monto_transaccion) AS amount,
           max(fecha_transaccion) AS last_transaction
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta) JOIN tarjeta_cliente USING (nro_tarjeta)
    WHERE year(fecha_transaccion) = 2025
    GROUP BY numrun
)
SELECT nro_cliente, coalesce(credits, 0) AS credits,
       coalesce(requested, 0)::DECIMAL(28, 2) AS credit_requested,
       coalesce(balance, 0)::DECIMAL(28, 2) AS open_balance,
       coalesce(cards, 0) AS cards, coalesce(transactions, 0) AS transactions,
       coalesce(amount, 0)::DECIMAL(28, 2) AS card_amount, last_transaction
FROM cliente
LEFT JOIN loans USING (nro_cliente)
LEFT JOIN balances USING (nro_cliente)
LEFT JOIN held USING (numrun)
LEFT JOIN spending USING (numrun)
