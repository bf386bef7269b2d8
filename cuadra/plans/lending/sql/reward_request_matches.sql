WITH candidates AS (
    SELECT nro_cliente, upper(concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno))
        AS nombre
    FROM cliente
    WHERE cod_tipo_cliente IN (SELECT codigo FROM catalogo WHERE campo = 'cod_tipo_cliente')
)
SELECT r.id_solicitud, count(c.nro_cliente) AS match_count,
       CASE match_count WHEN 0 THEN 'NOT_FOUND' WHEN 1 THEN 'FOUND' ELSE 'AMBIGUOUS' END AS status,
       if(match_count = 1, min(c.nro_cliente), NULL) AS nro_cliente
FROM solicitud_cliente r
LEFT JOIN candidates c ON c.nombre = r.nombre
WHERE r.tipo = 'PREMIO'
GROUP BY r.id_solicitud
