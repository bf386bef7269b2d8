WITH codes AS (
    SELECT coalesce(list(codigo) FILTER (campo = 'id_afp'), []) AS funds,
           coalesce(list(codigo) FILTER (campo = 'id_salud'), []) AS insurers,
           coalesce(list(codigo) FILTER (campo = 'id_marca'), []) AS brands,
           coalesce(list(codigo) FILTER (campo = 'id_categoria'), []) AS categories
    FROM catalogo
), audit (table_name, entry) AS (
    SELECT 'empleado', unnest([
        ('id_emp', 'PRIMARY_KEY', count(*) FILTER (id_emp IS NULL OR sharing > 1)),
        ('pnombre', 'NOT_NULL', count(*) FILTER (coalesce(pnombre, '') = '')),
        ('appaterno', 'NOT_NULL', count(*) FILTER (coalesce(appaterno, '') = '')),
        ('sueldo_base', 'NOT_NULL', count(*) FILTER (sueldo_base IS NULL)),
        ('sueldo_base', 'CHECK', count(*) FILTER (sueldo_base < 400000)),
        ('activo', 'CHECK', count(*) FILTER (activo NOT IN ('S', 'N', ''))),
        ('id_afp', 'FOREIGN_KEY', count(*) FILTER (NOT list_contains(funds, id_afp))),
        ('id_salud', 'FOREIGN_KEY', count(*) FILTER (NOT list_contains(insurers, id_salud)))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY id_emp) AS sharing FROM empleado), codes
    UNION ALL
    SELECT 'producto', unnest([
        ('id_producto', 'PRIMARY_KEY', count(*) FILTER (id_producto IS NULL OR sharing > 1)),
        ('nombre_producto', 'NOT_NULL', count(*) FILTER (coalesce(nombre_producto, '') = '')),
        ('id_marca', 'NOT_NULL', count(*) FILTER (id_marca IS NULL)),
        ('precio_unitario', 'CHECK', count(*) FILTER (precio_unitario < 0)),
        ('stock_minimo', 'CHECK', count(*) FILTER (stock_minimo < 3)),
        ('id_marca', 'FOREIGN_KEY', count(*) FILTER (NOT list_contains(brands, id_marca))),
        ('id_categoria', 'FOREIGN_KEY',
         count(*) FILTER (NOT list_contains(categories, id_categoria))),
        ('id_proveedor', 'FOREIGN_KEY',
         count(id_proveedor) FILTER (id_proveedor NOT IN (SELECT nro_cliente FROM cliente)))
    ])
    FROM (SELECT *, count(*) OVER (PARTITION BY id_producto) AS sharing FROM producto), codes
)
SELECT table_name, entry[1] AS column_name, entry[2] AS constraint_type, entry[3] AS violations,
       if(violations = 0, 'OK', 'VIOLATED') AS status
FROM audit
ORDER BY table_name, constraint_type, column_name
