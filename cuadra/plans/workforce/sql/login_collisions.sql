SELECT id_emp, user_name, count(*) OVER (PARTITION BY user_name) AS employees,
       first_value(id_emp) OVER (
           PARTITION BY user_name ORDER BY fecha_contrato NULLS LAST, id_emp
       ) AS kept_by
FROM {{employee_logins}} JOIN empleado USING (id_emp)
QUALIFY employees > 1
