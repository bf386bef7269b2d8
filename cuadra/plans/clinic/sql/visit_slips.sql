SELECT DISTINCT ate_id,
       strftime(fecha_atencion, '%d/%m/%Y') AS visit_date,
       strftime(fecha_atencion, '%H:%M:%S') AS visit_time,
       strftime(fecha_atencion, '%Y-%m') AS billing_month,
       strftime(fecha_venc_pago, '%d-%m-%Y') AS due_date,
       strftime(fecha_pago, '%d/%m/%y') AS paid_date
FROM atencion
