SELECT row_number() OVER (ORDER BY monto_total_transaccion DESC, nro_tarjeta, nro_transaccion)
           AS row_no,
       nro_tarjeta, nro_transaccion, fecha_transaccion, monto_total_transaccion
FROM (SELECT DISTINCT * FROM transaccion_tarjeta)
WHERE monto_total_transaccion IS NOT NULL
QUALIFY row_no <= 10
ORDER BY row_no
