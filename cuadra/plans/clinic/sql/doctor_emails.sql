SELECT id_emp,
       left(lower(concat(
           left(trim(unit, ' '), 2),
           CASE WHEN length(appaterno) >= 3 THEN appaterno[-3:-2]
                WHEN length(appaterno) = 2 THEN appaterno
                ELSE concat(appaterno, 'x') END,
           if(numrun_emp >= 100, right(numrun_emp::VARCHAR, 3), ''),
           '@clinica.example'
       )), 25) AS email
FROM {{service_assignment}}
JOIN empleado USING (id_emp)
