SELECT folio, rutcliente, count(c.nro_cliente) AS match_count,
       CASE match_count WHEN 0 THEN 'NOT_FOUND' WHEN 1 THEN 'FOUND' ELSE 'AMBIGUOUS' END AS status,
       if(match_count = 1, min(c.nro_cliente), NULL) AS nro_cliente
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
LEFT JOIN cliente c ON concat(numrun, '-', dvrun) = rutcliente
WHERE rutcliente <> ''
GROUP BY folio, rutcliente
