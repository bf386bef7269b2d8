SELECT * FROM credito_cliente
