WITH counts (table_name, row_count) AS (
    SELECT 'catalogo', count(*) FROM catalogo
    UNION ALL SELECT 'cliente', count(*) FROM cliente
    UNION ALL SELECT 'credito_cliente', count(*) FROM credito_cliente
    UNION ALL SELECT 'cuota_credito', count(*) FROM cuota_credito
    UNION ALL SELECT 'solicitud_cliente', count(*) FROM solicitud_cliente
    UNION ALL SELECT 'tarjeta_cliente', count(*) FROM tarjeta_cliente
    UNION ALL SELECT 'transaccion_tarjeta', count(*) FROM transaccion_tarjeta
    UNION ALL SELECT 'empleado', count(*) FROM empleado
    UNION ALL SELECT 'atencion', count(*) FROM atencion
    UNION ALL SELECT 'producto', count(*) FROM producto
    UNION ALL SELECT 'venta', count(*) FROM venta
    UNION ALL SELECT 'asesoria', count(*) FROM asesoria
)
SELECT *, table_name || ': ' || row_count AS label FROM counts
