WITH screened AS (
    SELECT t.nro_tarjeta, t.nro_transaccion,
           concat_ws(',',
               if(t.fecha_transaccion IS NULL, 'NO_DATE', NULL),
               if(t.monto_transaccion IS NULL OR t.monto_total_transaccion IS NULL,
                  'NO_AMOUNT', NULL),
               if(k.nombre IS NULL, 'UNKNOWN_TYPE', NULL),
               if(card.nro_tarjeta IS NULL, 'UNKNOWN_CARD', NULL),
               if(card.nro_tarjeta IS NOT NULL AND c.numrun IS NULL, 'UNKNOWN_HOLDER', NULL)
           ) AS reasons
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta) t
    LEFT JOIN tarjeta_cliente card ON card.nro_tarjeta = t.nro_tarjeta
    LEFT JOIN cliente c ON c.numrun = card.numrun
    LEFT JOIN catalogo k ON k.campo = 'cod_tptran_tarjeta' AND k.codigo = t.cod_tptran_tarjeta
)
SELECT nro_tarjeta, nro_transaccion, reasons = '' AS accepted, nullif(reasons, '') AS reasons
FROM screened
