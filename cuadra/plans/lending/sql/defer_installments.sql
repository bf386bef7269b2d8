WITH rates (cod_credito, cuotas_postergar, rate) AS (
    VALUES (1, 1, 0.000), (1, 2, 0.005), (2, 1, 0.010), (3, 1, 0.020)
), installments AS (
    SELECT DISTINCT * FROM cuota_credito
), ends AS (
    SELECT nro_solic_credito, nro_cuota AS last_number, valor_cuota AS last_value,
           max(fecha_venc_cuota) OVER (PARTITION BY nro_solic_credito) AS last_due
    FROM installments
    QUALIFY nro_cuota = max(nro_cuota) OVER (PARTITION BY nro_solic_credito)
), granted AS (
    SELECT nro_solic_credito, cuotas_postergar, last_number, last_due,
           round(last_value::DECIMAL(28, 2) * (1 + rate), 2)::DECIMAL(18, 2) AS new_value,
           (SELECT count(*) > 1 FROM credito_cliente other
            WHERE other.nro_cliente = r.nro_cliente AND year(other.fecha_solic_cred) = 2024)
                AS loyal
    FROM solicitud_cliente r
    JOIN credito_cliente l USING (nro_solic_credito)
    JOIN rates USING (cod_credito, cuotas_postergar)
    JOIN ends USING (nro_solic_credito)
    WHERE r.tipo = 'POSTERGACION' AND coalesce(r.nro_cliente = l.nro_cliente, true)
    QUALIFY count(*) OVER (PARTITION BY nro_solic_credito) = 1
), forgiven AS (
    SELECT nro_solic_credito, last_number AS nro_cuota FROM granted WHERE loyal
)
SELECT *, 'KEPT' AS action
FROM installments ANTI JOIN forgiven USING (nro_solic_credito, nro_cuota)
UNION ALL
SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota, valor_cuota,
       fecha_venc_cuota, valor_cuota, 0, 2, 'FORGIVEN'
FROM installments SEMI JOIN forgiven USING (nro_solic_credito, nro_cuota)
UNION ALL
SELECT nro_solic_credito, last_number + i,
       if(last_due = last_day(last_due),
          last_day(last_due + to_months(i)), (last_due + to_months(i))::DATE),
       new_value, NULL, NULL, new_value, NULL, 'ADDED'
FROM (SELECT *, unnest(generate_series(1, cuotas_postergar))::INTEGER AS i FROM granted)
