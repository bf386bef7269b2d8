SELECT count(*) AS row_count,
       coalesce(sum(valor_cuota), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(monto_pagado), 0)::DECIMAL(28, 2) AS total_paid,
       coalesce(sum(saldo_por_pagar), 0)::DECIMAL(28, 2) AS total_balance
FROM (SELECT DISTINCT * FROM cuota_credito)
