WITH printed AS (
    SELECT *,
           [replace(format('${:,}', round(amount)::BIGINT), '$-', '-$')
            FOR amount IN [sueldo_base, commission, fee, travel_bonus, total_pay]] AS amounts,
           [rtrim(rtrim(rate::VARCHAR, '0'), '.') || '%'
            FOR rate IN [commission_pct, fee_pct]] AS rates
    FROM {{payroll_statement}}
)
SELECT id_emp, contract_no, rut, full_name, profession, amounts[1] AS salary, insurer,
       rates[1] AS commission_pct, amounts[2] AS commission, rates[2] AS fee_pct, amounts[3] AS fee,
       amounts[4] AS travel_bonus, amounts[5] AS total_pay
FROM printed p
ORDER BY profession, sueldo_base DESC NULLS FIRST, p.commission_pct DESC, rut, contract_no
