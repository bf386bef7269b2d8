WITH staff AS (
    SELECT e.*, upper(k.nombre) AS status, (round(sueldo_base)::BIGINT - 1)::VARCHAR AS salary
    FROM empleado e
    JOIN catalogo k ON k.campo = 'id_estado_civil' AND k.codigo = e.id_estado_civil
)
SELECT id_emp,
       left(concat(
           (numrun_emp::VARCHAR)[3],
           year(fecha_nac) + 2,
           if(length(salary) >= 3, right(salary, 3), ''),
           lower(CASE
               WHEN status IN ('CASADO', 'ACUERDO DE UNION CIVIL') THEN left(appaterno, 2)
               WHEN status IN ('SOLTERO', 'DIVORCIADO') THEN appaterno[1] || appaterno[-1]
               WHEN status = 'VIUDO' THEN if(length(appaterno) >= 3, appaterno[-3:-2], '')
               WHEN status = 'SEPARADO' THEN if(length(appaterno) >= 2, right(appaterno, 2), '')
               ELSE 'xx' END),
           id_emp,
           '122025'
       ), 20) AS initial_code
FROM staff
