SELECT CASE WHEN days_overdue > 90 THEN '90+' WHEN days_overdue > 60 THEN '61-90'
            WHEN days_overdue > 30 THEN '31-60' ELSE '1-30' END AS days_overdue,
       count(*) AS loans, sum(overdue_count)::BIGINT AS installments,
       sum(overdue_balance) AS balance
FROM {{credit_arrears}}
GROUP BY 1
