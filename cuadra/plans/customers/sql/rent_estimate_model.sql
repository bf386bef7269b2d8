WITH properties AS (
    SELECT nro_cliente, generate_subscripts(propiedades, 1) AS list_position,
           unnest(propiedades, recursive := true)
    FROM cliente
), curves AS (
    SELECT id_tipo_propiedad, count(*) AS training_rows, count(DISTINCT superficie) AS areas,
           regr_intercept(ln(valor_arriendo), ln(superficie)) AS a,
           regr_slope(ln(valor_arriendo), ln(superficie)) AS b
    FROM properties
    WHERE valor_arriendo > 0 AND superficie > 0
    GROUP BY id_tipo_propiedad
)
SELECT nro_cliente, list_position, id_tipo_propiedad, valor_arriendo,
       coalesce(training_rows, 0) AS training_rows,
       CASE WHEN areas >= 2 THEN exp(a + b * ln(superficie)) END AS estimated_rent
FROM properties
LEFT JOIN curves USING (id_tipo_propiedad)
WHERE id_tipo_propiedad IS NOT NULL AND superficie > 0
