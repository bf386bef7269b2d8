SELECT nro_solic_credito, nro_cuota,
       format('{:<10.10} {:<9.9} {:<11} {:>12.12} {:<11} {:>12.12} {:>15.15} {:<14.14}',
              nro_solic_credito::VARCHAR,
              nro_cuota::VARCHAR,
              coalesce(strftime(fecha_venc_cuota, '%d/%m/%Y'), ''),
              format('{:,}', round(coalesce(valor_cuota, 0))::BIGINT),
              coalesce(strftime(fecha_pago_cuota, '%d/%m/%Y'), 'PENDIENTE'),
              format('{:,}', round(coalesce(monto_pagado, 0))::BIGINT),
              format('{:,}', round(coalesce(saldo_por_pagar, 0))::BIGINT),
              coalesce(cod_forma_pago::VARCHAR, '-')) AS text_line
FROM (SELECT DISTINCT * FROM cuota_credito)
