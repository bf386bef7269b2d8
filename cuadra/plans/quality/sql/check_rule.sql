SELECT 'minimum_salary' AS rule_name, 'empleado' AS table_name, id_emp AS row_key
FROM empleado WHERE sueldo_base < 400000
UNION SELECT 'active_flag', 'empleado', id_emp FROM empleado WHERE activo NOT IN ('S', 'N', '')
UNION SELECT 'commission_range', 'empleado', id_emp
FROM empleado WHERE vendedor.comision NOT BETWEEN 0 AND 0.25
UNION SELECT 'price_not_negative', 'producto', id_producto FROM producto WHERE precio_unitario < 0
UNION SELECT 'minimum_stock', 'producto', id_producto FROM producto WHERE stock_minimo < 3
UNION SELECT 'sex_code', 'cliente', nro_cliente FROM cliente WHERE sexo NOT IN ('M', 'F', 'O', '')
UNION SELECT 'visit_type', 'atencion', ate_id
FROM atencion WHERE tipo_atencion NOT IN ('general', 'urgencia', 'preventiva', '')
UNION SELECT 'payment_type', 'atencion', ate_id
FROM atencion WHERE tipo_pago NOT IN ('efectivo', 'tarjeta', 'convenio', '')
UNION SELECT 'positive_quantity', 'venta', folio
FROM (
    SELECT folio, unnest(detalle) AS item
    FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
)
WHERE item.cantidad <= 0
