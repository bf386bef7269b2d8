SELECT nro_cliente, coalesce(celular::VARCHAR, telefono::VARCHAR, 'Sin teléfono') AS phone,
       coalesce(nullif(mail, ''), 'Correo no registrado') AS email,
       coalesce(k.nombre, 'Sin comuna') AS district
FROM cliente
LEFT JOIN catalogo k ON k.campo = 'codcomuna' AND k.codigo = codcomuna
