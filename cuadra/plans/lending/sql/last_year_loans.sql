SELECT * FROM credito_cliente WHERE year(fecha_solic_cred) = 2024
