SELECT i.nro_solic_credito, l.nro_cliente, c.celular, count(*) AS overdue_count,
       sum(saldo_por_pagar)::DECIMAL(28, 2) AS overdue_balance,
       first(nro_cuota ORDER BY fecha_venc_cuota, nro_cuota) AS oldest_installment,
       DATE '2025-12-15' - min(fecha_venc_cuota) AS days_overdue
FROM (SELECT DISTINCT * FROM cuota_credito) i
LEFT JOIN credito_cliente l ON l.nro_solic_credito = i.nro_solic_credito
LEFT JOIN cliente c ON c.nro_cliente = l.nro_cliente
WHERE fecha_venc_cuota < DATE '2025-12-15' AND saldo_por_pagar > 0
GROUP BY i.nro_solic_credito, l.nro_cliente, c.celular
