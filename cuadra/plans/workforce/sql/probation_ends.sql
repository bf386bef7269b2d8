SELECT id_emp, fecha_contrato,
       if(fecha_contrato = last_day(fecha_contrato),
          last_day(fecha_contrato + INTERVAL 3 MONTH),
          (fecha_contrato + INTERVAL 3 MONTH)::DATE) AS probation_end
FROM empleado
