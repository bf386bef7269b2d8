WITH masters AS (
    SELECT DISTINCT * REPLACE (nullif(nombre, '') AS nombre) FROM maestro_planta
), plants AS (
    SELECT tabla, nro_fila, id_planta AS id,
           id_planta IS NULL OR nombre IS NULL OR codcomuna IS NULL AS missing,
           coalesce(length(nombre) > 50, false) AS too_long,
           codcomuna IS NOT NULL
           AND codcomuna NOT IN (SELECT codigo FROM catalogo WHERE campo = 'codcomuna') AS orphan
    FROM masters WHERE tabla = 'planta'
), kinds AS (
    SELECT tabla, nro_fila, id_tipo_maquina AS id,
           id_tipo_maquina IS NULL OR nombre IS NULL AS missing,
           coalesce(length(nombre) > 50 OR length(descripcion) > 100, false) AS too_long,
           false AS orphan
    FROM masters WHERE tabla = 'tipo_maquina'
), machines AS (
    SELECT tabla, nro_fila, id_maquina AS id,
           id_maquina IS NULL OR nombre IS NULL OR id_tipo_maquina IS NULL AS missing,
           coalesce(length(nombre) > 50, false) AS too_long,
           id_tipo_maquina IS NOT NULL AND id_tipo_maquina NOT IN (
               SELECT k.id FROM kinds k WHERE NOT (k.missing OR k.too_long)) AS orphan
    FROM masters WHERE tabla = 'maquina'
), shifts AS (
    SELECT tabla, nro_fila, id_asignacion,
           id_asignacion IS NULL OR id_emp IS NULL OR id_planta IS NULL OR id_turno IS NULL,
           false,
           id_emp IS NOT NULL AND id_emp NOT IN (SELECT e.id_emp FROM empleado e)
           OR id_turno IS NOT NULL
              AND id_turno NOT IN (SELECT codigo FROM catalogo WHERE campo = 'id_turno')
           OR id_planta IS NOT NULL AND id_planta NOT IN (
               SELECT id FROM plants WHERE NOT (missing OR too_long OR orphan))
    FROM masters WHERE tabla = 'turno_planta'
), orders AS (
    SELECT DISTINCT 'orden_mantencion', nro_fila, id_orden,
           id_orden IS NULL OR fecha_orden IS NULL OR id_maquina IS NULL,
           false,
           id_maquina IS NOT NULL AND id_maquina NOT IN (
               SELECT id FROM machines WHERE NOT (missing OR too_long OR orphan))
    FROM orden_mantencion
), checked AS (
    SELECT *, concat_ws(',', if(missing, 'MISSING', NULL), if(too_long, 'TOO_LONG', NULL),
                        if(orphan, 'NO_PARENT', NULL)) AS faults
    FROM (FROM plants UNION ALL FROM kinds UNION ALL FROM machines
          UNION ALL FROM shifts UNION ALL FROM orders)
), judged AS (
    SELECT tabla, nro_fila,
           CASE WHEN faults <> '' THEN faults
                WHEN row_number() OVER (PARTITION BY tabla, id, faults ORDER BY nro_fila) > 1
                THEN 'DUPLICATE' END AS reasons
    FROM checked
)
SELECT tabla AS table_name, nro_fila, reasons IS NULL AS loaded, reasons FROM judged
