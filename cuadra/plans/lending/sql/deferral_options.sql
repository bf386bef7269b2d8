SELECT nro_solic_credito, cod_credito, cuotas_postergar::BIGINT AS cuotas_postergar, rate
FROM credito_cliente
JOIN (VALUES (1, 1, 0.000), (1, 2, 0.005), (2, 1, 0.010), (3, 1, 0.020))
    AS rates (cod_credito, cuotas_postergar, rate) USING (cod_credito)
