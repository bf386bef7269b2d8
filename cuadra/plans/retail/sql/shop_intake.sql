WITH staff AS (
    SELECT id_emp, numrun_emp, nullif(coalesce(activo, 'S'), '') AS flag,
           coalesce(activo, '') IN ('S', 'N', '') AS sound
    FROM empleado
), candidates (table_name, row_key, sound, unique_value, activo, fecha_venta) AS (
    SELECT 'proveedor', nro_cliente, coalesce(empresa.nombre, '') <> '', nullif(mail, ''), NULL, NULL
    FROM cliente WHERE empresa IS NOT NULL
    UNION ALL
    SELECT 'marca', codigo, coalesce(nombre, '') <> '', nombre, NULL, NULL
    FROM catalogo WHERE campo = 'id_marca'
    UNION ALL
    SELECT 'empleado', id_emp, sound, numrun_emp::VARCHAR, flag, NULL FROM staff
    UNION ALL
    SELECT 'venta', folio,
           id_emp IS NULL
           OR id_emp IN (SELECT min(s.id_emp) FROM staff s WHERE sound GROUP BY numrun_emp),
           id_venta::VARCHAR, NULL, coalesce(fecha_venta, DATE '2025-12-15')
    FROM (FROM venta QUALIFY row_number() OVER (PARTITION BY folio ORDER BY revision DESC) = 1)
), judged AS (
    SELECT *, CASE WHEN sound AND unique_value IS NOT NULL THEN nullif(
        min(row_key) OVER (PARTITION BY table_name, sound, unique_value), row_key) END AS duplicate_of
    FROM candidates
)
SELECT table_name, row_key,
       CASE WHEN NOT sound THEN 'INVALID' WHEN duplicate_of IS NULL THEN 'LOADED'
            ELSE 'DUPLICATE' END AS status,
       duplicate_of, activo, fecha_venta
FROM judged
