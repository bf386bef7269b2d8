SELECT * FROM credito_cliente WHERE monto_solicitado BETWEEN 1000000 AND 10000000
