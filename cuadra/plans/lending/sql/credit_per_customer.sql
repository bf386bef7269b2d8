SELECT nro_cliente, count(nro_solic_credito) AS loans,
       coalesce(sum(monto_solicitado), 0)::DECIMAL(28, 2) AS requested
FROM cliente
LEFT JOIN credito_cliente USING (nro_cliente)
GROUP BY nro_cliente
