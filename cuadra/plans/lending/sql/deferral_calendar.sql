SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota, valor_cuota, saldo_por_pagar
FROM {{defer_installments}}
WHERE action = 'ADDED'
