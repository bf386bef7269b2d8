SELECT folio, generate_subscripts(detalle, 1) AS line_no, unnest(detalle, recursive := true)
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
