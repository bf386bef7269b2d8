WITH customers AS (
    SELECT *, (saldo::DECIMAL(24, 2) * 100)::HUGEINT AS used,
           (credito::DECIMAL(24, 2) * 100)::HUGEINT AS allowed
    FROM cliente
    WHERE estado = 'A' AND credito > 0
)
SELECT nro_cliente, rpad(concat(numrun, '-', dvrun), 10, '*') AS rut,
       concat(pnombre, ' ', appaterno) AS customer_name,
       coalesce(telefono::VARCHAR, 'Sin teléfono') AS phone,
       coalesce(k.nombre, 'Sin comuna') AS district,
       CASE WHEN coalesce(mail, '') = '' THEN 'Correo no registrado'
            WHEN regexp_full_match(mail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN mail
            ELSE 'Formato de correo inválido' END AS email,
       if(contains(mail, '@'), mail[instr(mail, '@') + 1:], 'Sin dominio') AS mail_domain,
       credito, saldo,
       CASE WHEN 2 * used < allowed THEN concat('Bueno: Dif ', round(credito - saldo)::BIGINT)
            WHEN 5 * used <= 4 * allowed THEN concat('Regular: Saldo ', round(saldo)::BIGINT)
            ELSE concat('Crítico: ', (200 * used + allowed) // (2 * allowed), '% usado')
       END AS credit_class,
       CASE WHEN used > allowed THEN 'SOBREPASA LÍMITE'
            WHEN 10 * used > 9 * allowed THEN 'ALTO RIESGO'
            ELSE 'DENTRO DE LÍMITES' END AS risk
FROM customers
LEFT JOIN catalogo k ON k.campo = 'codcomuna' AND k.codigo = codcomuna
ORDER BY customer_name, nro_cliente
