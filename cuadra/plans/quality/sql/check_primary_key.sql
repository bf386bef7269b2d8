WITH all_keys (table_name, key_1, key_2, has_null) AS (
    SELECT 'transaccion_tarjeta', nro_tarjeta, nro_transaccion,
           nro_tarjeta IS NULL OR nro_transaccion IS NULL
    FROM transaccion_tarjeta
    UNION ALL
    SELECT 'cuota_credito', nro_solic_credito, nro_cuota,
           nro_solic_credito IS NULL OR nro_cuota IS NULL
    FROM cuota_credito
    UNION ALL SELECT 'atencion', ate_id, NULL, ate_id IS NULL FROM atencion
    UNION ALL SELECT 'venta', id_venta, NULL, id_venta IS NULL FROM venta
)
SELECT table_name, key_1, key_2, if(has_null, 'NULL_KEY', 'REPEATED_KEY') AS problem,
       count(*) AS row_count
FROM all_keys
GROUP BY table_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
