SELECT c.nro_cliente, c.renta, max(l.fecha_solic_cred) AS latest_mortgage
FROM cliente c
LEFT JOIN credito_cliente l ON l.nro_cliente = c.nro_cliente AND l.cod_credito = 1
GROUP BY c.nro_cliente, c.renta
