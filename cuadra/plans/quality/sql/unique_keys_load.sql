WITH RECURSIVE candidates (table_name, row_key, sound, key_names, key_values) AS (
    SELECT 'cliente', nro_cliente, numrun IS NOT NULL, ['numrun', 'mail', 'celular'],
           [numrun::VARCHAR, nullif(mail, ''), celular::VARCHAR]
    FROM cliente
    UNION
    SELECT 'turno_planta', nro_fila,
           id_asignacion IS NOT NULL AND id_emp IS NOT NULL AND id_turno IS NOT NULL,
           ['id_asignacion', 'id_emp,id_turno'], [id_asignacion::VARCHAR, id_emp || ' ' || id_turno]
    FROM maestro_planta WHERE tabla = 'turno_planta'
    UNION
    SELECT 'orden_mantencion', nro_fila,
           id_orden IS NOT NULL AND id_maquina IS NOT NULL AND fecha_orden IS NOT NULL,
           ['id_orden', 'id_maquina,fecha_orden'],
           [id_orden::VARCHAR, id_maquina || ' ' || fecha_orden]
    FROM orden_mantencion
), claims AS (
    FROM (
        SELECT table_name, row_key, generate_subscripts(key_names, 1) AS place,
               unnest(key_names) AS key_name, unnest(key_values) AS value
        FROM candidates WHERE sound
    ) WHERE value IS NOT NULL
), steps AS (
    -- Each step drops the rows that want a taken value, and loads those now first for all theirs.
    SELECT table_name, row_key, place, value, false AS loaded FROM claims
    UNION ALL
    SELECT table_name, row_key, place, value,
           bool_and(is_first) OVER (PARTITION BY table_name, row_key)
    FROM (
        SELECT *, row_key = min(row_key) OVER (PARTITION BY table_name, place, value) AS is_first
        FROM (
            FROM (
                SELECT *, bool_or(loaded) OVER (PARTITION BY table_name, place, value) AS taken
                FROM steps
            ) QUALIFY NOT bool_or(taken) OVER (PARTITION BY table_name, row_key)
        )
    )
), clashes AS (
    SELECT table_name, claims.row_key,
           min_by(key_name, place) AS clash_key, min_by(steps.row_key, place) AS duplicate_of
    FROM claims
    JOIN steps USING (table_name, place, value)
    WHERE loaded AND steps.row_key < claims.row_key
    GROUP BY ALL
)
SELECT table_name, row_key,
       CASE WHEN NOT sound THEN 'INVALID' WHEN clash_key IS NULL THEN 'LOADED'
            ELSE 'DUPLICATE' END AS status,
       clash_key, duplicate_of
FROM candidates
LEFT JOIN clashes USING (table_name, row_key)
