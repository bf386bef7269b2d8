WITH totals (job_name, row_count, base_total, result_total) AS (
    SELECT 'card_points_detail', count(*), sum(monto_transaccion), coalesce(sum(points), 0)
    FROM {{card_points_detail}}
    UNION ALL
    SELECT 'advance_levy_detail', count(*), sum(monto_total_transaccion), coalesce(sum(levy), 0)
    FROM {{advance_levy_detail}}
    UNION ALL
    SELECT 'late_payment_fines', count(*), sum(days_late)::BIGINT, coalesce(sum(fine), 0)
    FROM {{late_payment_fines}}
    UNION ALL
    SELECT 'service_assignment', count(*), sum(visits)::BIGINT, NULL
    FROM {{service_assignment}}
), brackets AS (
    FROM catalogo WHERE campo = 'tramo_aporte'
), applying AS (
    SELECT (SELECT count(*) FROM brackets WHERE monto_total_transaccion BETWEEN desde AND hasta) AS holding,
           (SELECT count(*) FROM brackets WHERE desde = 600001) AS fallbacks
    FROM {{advance_levy_detail}} WHERE monto_total_transaccion IS NOT NULL
)
SELECT job_name, row_count, coalesce(base_total, 0)::DECIMAL(28, 2) AS base_total,
       result_total::BIGINT AS result_total,
       job_name <> 'advance_levy_detail'
       OR NOT EXISTS (FROM applying WHERE if(holding > 0, holding, fallbacks) <> 1) AS published
FROM totals
