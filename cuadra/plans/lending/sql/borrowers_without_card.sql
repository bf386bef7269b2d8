SELECT nro_cliente, numrun, celular
FROM cliente c
WHERE EXISTS (FROM credito_cliente l WHERE l.nro_cliente = c.nro_cliente)
  AND NOT EXISTS (FROM tarjeta_cliente t WHERE t.numrun = c.numrun)
