WITH required_values (table_name, row_key, column_name, text) AS (
    SELECT 'cliente', nro_cliente,
           unnest(['pnombre', 'appaterno', 'sexo', 'fecha_nacimiento', 'codcomuna']),
           unnest([pnombre, appaterno, sexo, fecha_nacimiento::VARCHAR, codcomuna::VARCHAR])
    FROM cliente
    UNION ALL
    SELECT 'empleado', id_emp, unnest(['pnombre', 'appaterno', 'sueldo_base']),
           unnest([pnombre, appaterno, sueldo_base::VARCHAR])
    FROM empleado
    UNION ALL
    SELECT 'producto', id_producto, unnest(['nombre_producto', 'id_marca']),
           unnest([nombre_producto, id_marca::VARCHAR])
    FROM producto
    UNION ALL
    SELECT 'atencion', ate_id,
           unnest(['pac_run', 'med_run', 'fecha_atencion', 'tipo_atencion', 'monto']),
           unnest([pac_run::VARCHAR, med_run::VARCHAR, fecha_atencion::VARCHAR, tipo_atencion,
                   monto::VARCHAR])
    FROM atencion
)
SELECT DISTINCT table_name, column_name, row_key FROM required_values WHERE coalesce(text, '') = ''
