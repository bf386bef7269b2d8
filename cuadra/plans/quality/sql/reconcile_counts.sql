WITH counts (job_name, source_rows, output_rows) AS (
    SELECT 'employee_logins', count(*), (SELECT count(*) FROM {{employee_logins}})
    FROM empleado
    UNION ALL
    SELECT 'card_points_detail', count(*), (SELECT count(*) FROM {{card_points_detail}})
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta)
    WHERE year(fecha_transaccion) = 2025
    UNION ALL
    SELECT 'late_payment_fines', count(*), (SELECT count(*) FROM {{late_payment_fines}})
    FROM (SELECT DISTINCT * FROM atencion)
    WHERE year(fecha_pago) = 2024 AND fecha_pago > fecha_venc_pago
)
SELECT *, source_rows - output_rows AS missed_rows,
       source_rows > 0 AND source_rows = output_rows AS is_complete
FROM counts
