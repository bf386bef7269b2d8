SELECT nro_solic_credito, nro_cuota,
       strftime(fecha_venc_cuota, '%d/%m/%Y') AS due_date,
       coalesce(valor_cuota, 0) AS amount,
       coalesce(strftime(fecha_pago_cuota, '%d/%m/%Y'), 'PENDIENTE') AS paid_date,
       coalesce(monto_pagado, 0) AS paid,
       coalesce(saldo_por_pagar, 0) AS balance,
       coalesce(cod_forma_pago::VARCHAR, '-') AS payment_method,
       sum(amount) OVER loan::DECIMAL(28, 2) AS total_amount,
       sum(paid) OVER loan::DECIMAL(28, 2) AS total_paid,
       sum(balance) OVER loan::DECIMAL(28, 2) AS total_balance
FROM (SELECT DISTINCT * FROM cuota_credito)
WINDOW loan AS (PARTITION BY nro_solic_credito)
ORDER BY nro_solic_credito, nro_cuota
