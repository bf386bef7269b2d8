SELECT id_emp, rtrim(rtrim(vendedor.comision::VARCHAR, '0'), '.') AS rate,
       rtrim(rtrim((vendedor.comision * 100)::VARCHAR, '0'), '.') || '%' AS rate_pct
FROM empleado
WHERE vendedor IS NOT NULL
