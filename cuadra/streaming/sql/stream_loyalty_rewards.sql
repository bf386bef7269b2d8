SELECT r.nro_cliente, count(*) AS requests,
       last(id_solicitud ORDER BY fecha_registro, id_solicitud) AS last_request,
       total_credit, reward
FROM {{loyalty_rewards}} r
JOIN solicitud_cliente ON tipo = 'PREMIO' AND nombre = upper(full_name)
GROUP BY r.nro_cliente, total_credit, reward
