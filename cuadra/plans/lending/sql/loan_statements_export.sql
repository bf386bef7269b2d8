WITH schedule AS MATERIALIZED {{defer_installments}}, statements AS (
    SELECT nro_solic_credito, [
        'DETALLE DE CUOTAS DEL CRÉDITO ' || nro_solic_credito || ':',
        repeat('=', 73),
        'NRO_SOLIC  NRO_CUOTA FECHA_VENC  VALOR_CUOTA  FECHA_PAGO  MONTO_PAGADO SALDO_POR_PAGAR COD_FORMA_PAGO',
        '---------- --------- ----------- ------------ ----------- ------------ --------------- --------------'
    ] || list(format('{:<10} {:<9} {:<11} {:>12} {:<11} {:>12} {:>15} {:<14}',
        nro_solic_credito::VARCHAR,
        nro_cuota::VARCHAR,
        coalesce(strftime(fecha_venc_cuota, '%d/%m/%Y'), ''),
        format('{:,}', round(coalesce(valor_cuota, 0))::BIGINT),
        coalesce(strftime(fecha_pago_cuota, '%d/%m/%Y'), 'PENDIENTE'),
        format('{:,}', round(coalesce(monto_pagado, 0))::BIGINT),
        format('{:,}', round(coalesce(saldo_por_pagar, 0))::BIGINT),
        coalesce(cod_forma_pago::VARCHAR, '-')) ORDER BY nro_cuota
    ) || [
        repeat('=', 73),
        'TOTALES:',
        repeat(' ', 43) || format('{:>12} {:>12} {:>15}',
            format('{:,}', round(coalesce(sum(valor_cuota), 0))::BIGINT),
            format('{:,}', round(coalesce(sum(monto_pagado), 0))::BIGINT),
            format('{:,}', round(coalesce(sum(saldo_por_pagar), 0))::BIGINT)),
        repeat('=', 73)
    ] AS lines
    FROM schedule
    GROUP BY nro_solic_credito
)
SELECT nro_solic_credito, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS text_line
FROM statements
