SELECT esp_id, count(*) AS visits, sum(monto)::DECIMAL(28, 2) AS total_charge,
       (sign(sum(monto)) * (((abs(sum(monto)) * 200)::HUGEINT + count(monto)) // (2 * count(monto)))
        * 0.01)::DECIMAL(18, 2) AS avg_charge,
       min(monto) AS min_charge, max(monto) AS max_charge, k.nombre AS specialty
FROM (SELECT DISTINCT * FROM atencion)
JOIN catalogo k ON k.campo = 'esp_id' AND k.codigo = esp_id
GROUP BY esp_id, k.nombre
