SELECT * REPLACE (
    nullif(tipo_atencion, '') AS tipo_atencion,
    nullif(diagnostico, '') AS diagnostico,
    nullif(tipo_pago, '') AS tipo_pago
)
FROM atencion
