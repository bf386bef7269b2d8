WITH orphans (table_name, column_name, missing_key) AS (
    SELECT 'transaccion_tarjeta', 'nro_tarjeta', nro_tarjeta
    FROM transaccion_tarjeta ANTI JOIN tarjeta_cliente USING (nro_tarjeta)
    UNION ALL SELECT 'tarjeta_cliente', 'numrun', numrun
    FROM tarjeta_cliente ANTI JOIN cliente USING (numrun)
    UNION ALL SELECT 'atencion', 'pac_run', pac_run
    FROM atencion ANTI JOIN cliente ON numrun = pac_run
    UNION ALL SELECT 'atencion', 'med_run', med_run
    FROM atencion ANTI JOIN empleado ON numrun_emp = med_run
    UNION ALL SELECT 'cuota_credito', 'nro_solic_credito', nro_solic_credito
    FROM cuota_credito ANTI JOIN credito_cliente USING (nro_solic_credito)
    UNION ALL SELECT 'credito_cliente', 'nro_cliente', nro_cliente
    FROM credito_cliente ANTI JOIN cliente USING (nro_cliente)
    UNION ALL SELECT 'producto', 'id_proveedor', id_proveedor
    FROM producto ANTI JOIN cliente ON nro_cliente = id_proveedor
    UNION ALL SELECT 'producto', 'id_marca', id_marca
    FROM producto ANTI JOIN catalogo ON campo = 'id_marca' AND codigo = id_marca
    UNION ALL SELECT 'producto', 'id_categoria', id_categoria
    FROM producto ANTI JOIN catalogo ON campo = 'id_categoria' AND codigo = id_categoria
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
