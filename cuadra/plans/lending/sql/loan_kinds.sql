SELECT nro_solic_credito, cod_credito,
       CASE cod_credito WHEN 1 THEN 'Hipotecario' WHEN 2 THEN 'Consumo' WHEN 3 THEN 'Automotriz'
                        ELSE 'Otro' END AS loan_kind
FROM credito_cliente
