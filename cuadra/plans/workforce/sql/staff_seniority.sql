SELECT id_emp, date_sub('year', fecha_nac, DATE '2025-12-15') AS age,
       floor(service)::BIGINT AS completed_service, round(service)::BIGINT AS nearest_service
FROM (
    SELECT *, (date_diff('month', fecha_contrato, DATE '2025-12-15')
               + (15 - day(fecha_contrato)) / 31) / 12 AS service
    FROM empleado
)
