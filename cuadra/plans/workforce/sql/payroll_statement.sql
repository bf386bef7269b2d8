WITH contracts AS (
    SELECT *, generate_subscripts(contratos, 1) AS contract_no, unnest(contratos) AS contract,
           coalesce(profesional.porcentaje_comision, 0)::DECIMAL(5, 2) AS commission_pct,
           CASE WHEN sueldo_base <= 1000000 THEN 5 WHEN sueldo_base <= 2000000 THEN 7
                WHEN sueldo_base <= 3000000 THEN 10 WHEN sueldo_base <= 5000000 THEN 12
                ELSE 15 END::DECIMAL(5, 2) AS fee_pct,
           sueldo_base::DECIMAL(24, 2) * 0.01 AS one_percent
    FROM empleado
    WHERE profesional IS NOT NULL
)
SELECT id_emp, contract_no, concat(numrun_emp, '-', dvrun_emp) AS rut,
       concat(pnombre, ' ', appaterno) AS full_name, p.nombre AS profession, sueldo_base,
       s.nombre AS insurer, commission_pct,
       coalesce(round(one_percent * commission_pct), 0)::BIGINT AS commission,
       fee_pct, round(one_percent * fee_pct)::BIGINT AS fee,
       CASE t.nombre WHEN 'Indefinido Jornada Completa' THEN 150000
                     WHEN 'Indefinido Jornada Parcial' THEN 120000
                     WHEN 'Plazo fijo' THEN 60000 WHEN 'Honorarios' THEN 50000
                     ELSE 0 END::BIGINT AS travel_bonus,
       round(one_percent * (100 + commission_pct + fee_pct) + travel_bonus)::BIGINT AS total_pay
FROM contracts
JOIN catalogo t ON t.campo = 'id_tipo_contrato' AND t.codigo = contract.id_tipo_contrato
LEFT JOIN catalogo p ON p.campo = 'id_profesion' AND p.codigo = profesional.id_profesion
LEFT JOIN catalogo s ON s.campo = 'id_salud' AND s.codigo = id_salud
