WITH candidates AS (
    SELECT nro_cliente, concat(numrun, '-', dvrun) AS rut,
           concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno) AS full_name,
           k.nombre AS customer_type,
           (SELECT round(coalesce(sum(monto_solicitado), 0))::BIGINT FROM credito_cliente l
            WHERE l.nro_cliente = c.nro_cliente) AS total_credit
    FROM cliente c
    JOIN catalogo k ON k.campo = 'cod_tipo_cliente' AND k.codigo = c.cod_tipo_cliente
)
SELECT *, if(total_credit > 0, round(total_credit * 0.03), 0)::BIGINT AS reward
FROM candidates
WHERE upper(full_name) IN (SELECT nombre FROM solicitud_cliente WHERE tipo = 'PREMIO')
QUALIFY count(*) OVER (PARTITION BY upper(full_name)) = 1
