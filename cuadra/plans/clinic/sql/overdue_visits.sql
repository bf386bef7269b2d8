SELECT DISTINCT ate_id, pac_run, monto, fecha_venc_pago, fecha_pago
FROM atencion
WHERE monto > 0 AND coalesce(fecha_pago, DATE '2025-12-15') > fecha_venc_pago
