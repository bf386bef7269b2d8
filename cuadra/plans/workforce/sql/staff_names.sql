SELECT id_emp, concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno) AS full_name,
       concat(appaterno, ' ', apmaterno, ', ', pnombre) AS filing_name
FROM empleado
