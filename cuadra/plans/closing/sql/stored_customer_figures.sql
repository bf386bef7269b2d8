WITH fines AS MATERIALIZED {{late_payment_fines}}, points AS MATERIALIZED {{card_points_detail}}
SELECT c.nro_cliente, r.reward,
       (SELECT count(*) FROM fines WHERE pac_run = c.numrun) AS late_payments,
       (SELECT coalesce(sum(fine), 0)::BIGINT FROM fines WHERE pac_run = c.numrun) AS total_fines,
       (SELECT count(*) FROM points p WHERE p.numrun = c.numrun) AS transactions,
       (SELECT coalesce(sum(p.points), 0)::BIGINT FROM points p WHERE p.numrun = c.numrun) AS total_points
FROM cliente c LEFT JOIN {{loyalty_rewards}} r ON r.nro_cliente = c.nro_cliente
WHERE r.nro_cliente IS NOT NULL
   OR c.numrun IN (SELECT pac_run FROM fines UNION SELECT numrun FROM points)
