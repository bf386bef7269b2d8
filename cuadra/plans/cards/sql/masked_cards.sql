SELECT nro_tarjeta,
       if(length(digits) >= 4, left(digits, 4) || ' **** ' || right(digits, 4), ' **** ')
           AS masked_number
FROM (SELECT nro_tarjeta, nro_tarjeta::VARCHAR AS digits FROM tarjeta_cliente)
