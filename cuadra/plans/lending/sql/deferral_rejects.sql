WITH checked AS (
    SELECT r.id_solicitud, r.nro_solic_credito, l.cod_credito,
           CASE WHEN l.nro_solic_credito IS NULL THEN 'CREDIT_NOT_FOUND'
                WHEN r.nro_cliente <> l.nro_cliente THEN 'WRONG_OWNER'
                WHEN l.cod_credito = 1 AND coalesce(cuotas_postergar, 0) NOT IN (1, 2)
                  OR l.cod_credito IN (2, 3) AND coalesce(cuotas_postergar, 0) <> 1 THEN 'BAD_COUNT'
                WHEN coalesce(l.cod_credito, 0) NOT IN (1, 2, 3) THEN 'BAD_TYPE'
                WHEN r.nro_solic_credito NOT IN (SELECT nro_solic_credito FROM cuota_credito)
                    THEN 'NO_INSTALLMENTS'
           END AS fault
    FROM solicitud_cliente r
    LEFT JOIN credito_cliente l ON l.nro_solic_credito = r.nro_solic_credito
    WHERE r.tipo = 'POSTERGACION'
)
SELECT id_solicitud, nro_solic_credito, coalesce(fault, 'REPEATED_REQUEST') AS reason,
       CASE fault WHEN 'WRONG_OWNER' THEN -20001
                  WHEN 'BAD_COUNT' THEN -20001 - cod_credito
                  WHEN 'BAD_TYPE' THEN -20005 END::BIGINT AS error_code
FROM checked
QUALIFY fault IS NOT NULL
     OR count(*) FILTER (fault IS NULL) OVER (PARTITION BY nro_solic_credito) > 1
