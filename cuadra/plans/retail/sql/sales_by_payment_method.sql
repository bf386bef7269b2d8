SELECT folio, fecha_venta, codpago, total
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
WHERE codpago IN (2, 3)
