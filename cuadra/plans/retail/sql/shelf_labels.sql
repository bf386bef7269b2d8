SELECT id_producto, lpad(nullif(codproducto, ''), 8, '0') AS label_code,
       rpad(nullif(nombre_producto, ''), 24, '.') AS label_name
FROM producto
