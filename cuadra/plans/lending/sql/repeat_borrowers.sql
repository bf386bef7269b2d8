SELECT nro_cliente, count(*) AS loans
FROM credito_cliente
WHERE year(fecha_solic_cred) = 2024 AND nro_cliente IS NOT NULL
GROUP BY nro_cliente
HAVING count(*) > 1
