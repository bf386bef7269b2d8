WITH staff AS (
    SELECT e.*, k.nombre AS status,
           round((date_diff('month', fecha_contrato, DATE '2025-12-15')
                  + (15 - day(fecha_contrato)) / 31) / 12)::BIGINT AS tenure
    FROM empleado e
    JOIN catalogo k ON k.campo = 'id_estado_civil' AND k.codigo = e.id_estado_civil
)
SELECT id_emp, numrun_emp, dvrun_emp,
       left(concat(pnombre, ' ', snombre, ' ', appaterno), 60) AS employee_name,
       left(concat(lower(status[1]), lower(left(pnombre, 3)), nullif(length(pnombre), 0), '*',
                   abs(round(sueldo_base)::BIGINT) % 10, dvrun_emp, tenure,
                   if(tenure < 10, 'X', '')), 20) AS user_name
FROM staff
