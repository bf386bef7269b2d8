WITH people AS (
    SELECT id_emp, idiomas, id_turno,
           length(pnombre) BETWEEN 1 AND 100 AND length(appaterno) BETWEEN 1 AND 100
           AND id_sucursal IN (SELECT codigo FROM catalogo WHERE campo = 'id_sucursal')
           AND codcomuna IN (SELECT codigo FROM catalogo WHERE campo = 'codcomuna')
           AND id_estado_civil IN (SELECT codigo FROM catalogo WHERE campo = 'id_estado_civil')
               AS sound
    FROM empleado
), skills AS (
    SELECT id_emp, skill.id_idioma,
           sound AND skill.id_idioma IN (SELECT codigo FROM catalogo WHERE campo = 'id_idioma')
           AND skill.id_dominio IN (SELECT codigo FROM catalogo WHERE campo = 'id_dominio') AS sound
    FROM (SELECT id_emp, sound, unnest(idiomas) AS skill FROM people)
), shifts AS (
    SELECT sound AND id_turno IN (SELECT codigo FROM catalogo WHERE campo = 'id_turno') AS sound
    FROM people WHERE id_turno IS NOT NULL
), counts (table_name, rows_in, loaded) AS (
    SELECT 'personal', count(*), count(*) FILTER (sound) FROM people
    UNION ALL
    SELECT 'personal_idioma', count(*), count(DISTINCT (id_emp, id_idioma)) FILTER (sound)
    FROM skills
    UNION ALL
    SELECT 'asignacion_turno', count(*), count(*) FILTER (sound) FROM shifts
)
SELECT *, rows_in - loaded AS rejected FROM counts
