WITH staff AS (
    SELECT id_emp, vendedor,
           length(pnombre) BETWEEN 1 AND 100 AND length(appaterno) BETWEEN 1 AND 100
           AND sueldo_base >= 400000 AND coalesce(activo, '') IN ('S', 'N', '')
           AND (id_afp IS NULL OR id_afp IN (SELECT codigo FROM catalogo WHERE campo = 'id_afp'))
           AND (id_salud IS NULL
                OR id_salud IN (SELECT codigo FROM catalogo WHERE campo = 'id_salud')) AS sound
    FROM empleado
), sellers AS (
    SELECT id_emp, sound AND coalesce(vendedor.comision BETWEEN 0 AND 0.25, true) AS sound
    FROM staff WHERE vendedor IS NOT NULL
), products AS (
    SELECT codproducto,
           length(nombre_producto) BETWEEN 1 AND 200
           AND id_marca IN (SELECT codigo FROM catalogo WHERE campo = 'id_marca')
           AND (id_categoria IS NULL
                OR id_categoria IN (SELECT codigo FROM catalogo WHERE campo = 'id_categoria'))
           AND (id_proveedor IS NULL OR id_proveedor IN (SELECT nro_cliente FROM cliente))
           AND coalesce(precio_unitario >= 0, true) AND coalesce(stock_minimo >= 3, true) AS sound
    FROM producto
), sales AS (
    SELECT detalle,
           (id_emp IS NULL OR id_emp IN (SELECT id_emp FROM sellers WHERE sound))
           AND (codpago IS NULL
                OR codpago IN (SELECT codigo FROM catalogo WHERE campo = 'codpago')) AS sound
    FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
), sale_lines AS (
    SELECT sound AND coalesce(item.cantidad > 0, true)
           AND (coalesce(item.codproducto, '') = ''
                OR item.codproducto IN (SELECT codproducto FROM products WHERE sound)) AS sound
    FROM (SELECT sound, unnest(detalle) AS item FROM sales)
), counts (table_name, rows_in, loaded) AS (
    SELECT 'empleado', count(*), count(*) FILTER (sound) FROM staff
    UNION ALL SELECT 'vendedor', count(*), count(*) FILTER (sound) FROM sellers
    UNION ALL SELECT 'producto', count(*), count(*) FILTER (sound) FROM products
    UNION ALL SELECT 'venta', count(*), count(*) FILTER (sound) FROM sales
    UNION ALL SELECT 'detalle_venta', count(*), count(*) FILTER (sound) FROM sale_lines
)
SELECT *, rows_in - loaded AS rejected FROM counts
