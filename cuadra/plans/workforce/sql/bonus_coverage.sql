WITH categories AS (
    SELECT id_categoria_emp, count(*) AS employees, count(bono_jefatura) AS with_bonus,
           (coalesce(sum(bono_jefatura), 0) * 100)::HUGEINT AS cents
    FROM empleado
    GROUP BY id_categoria_emp
)
SELECT id_categoria_emp, employees, with_bonus,
       (sign(cents) * ((2 * abs(cents) + with_bonus) // nullif(2 * with_bonus, 0)) * 0.01)
           ::DECIMAL(18, 2) AS avg_per_recipient,
       (sign(cents) * ((2 * abs(cents) + employees) // (2 * employees)) * 0.01)
           ::DECIMAL(18, 2) AS avg_per_employee
FROM categories
