SELECT DISTINCT ate_id, fecha_atencion, concat(pnombre, ' ', appaterno) AS patient_name,
       district.nombre AS district, specialty.nombre AS specialty
FROM atencion
JOIN cliente ON numrun = pac_run
JOIN catalogo district ON district.campo = 'codcomuna' AND district.codigo = codcomuna
JOIN catalogo specialty ON specialty.campo = 'esp_id' AND specialty.codigo = esp_id
