WITH measured (table_name, column_name, row_key, allowed, actual) AS (
    SELECT 'cliente', 'direccion', nro_cliente, 200::BIGINT, length(direccion) FROM cliente
    UNION SELECT 'cliente', 'mail', nro_cliente, 150, length(mail) FROM cliente
    UNION SELECT 'empleado', 'pnombre', id_emp, 100, length(pnombre) FROM empleado
    UNION SELECT 'empleado', 'appaterno', id_emp, 100, length(appaterno) FROM empleado
    UNION SELECT 'empleado', 'activo', id_emp, 1, length(activo) FROM empleado
    UNION SELECT 'producto', 'nombre_producto', id_producto, 200, length(nombre_producto)
    FROM producto
    UNION SELECT 'atencion', 'tipo_atencion', ate_id, 20, length(tipo_atencion) FROM atencion
    UNION SELECT 'atencion', 'monto', ate_id, 8, length(abs(monto)::VARCHAR) - 3 FROM atencion
    UNION SELECT 'empleado', 'sueldo_base', id_emp, 10, length(abs(sueldo_base)::VARCHAR) - 3
    FROM empleado
    UNION SELECT 'producto', 'precio_unitario', id_producto, 10,
                 length(abs(precio_unitario)::VARCHAR) - 3
    FROM producto
)
SELECT * FROM measured WHERE actual > allowed
