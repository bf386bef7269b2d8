SELECT nro_cliente, direccion, codcomuna
FROM cliente
WHERE telefono IS NULL AND celular IS NULL AND direccion <> ''
