WITH companies AS (
    SELECT nro_cliente, concat(numrun, '-', dvrun) AS rut, empresa.nombre AS company_name,
           date_sub('year', empresa.fecha_inicio_actividades, DATE '2025-12-15') AS age_years,
           coalesce(empresa.iva_declarado, 0) AS vat,
           (SELECT count(DISTINCT id_asesoria) FROM asesoria a
            WHERE id_empresa = nro_cliente AND a.estado = 'TERMINADA'
              AND year(fecha_termino) = 2024)
               AS engagements
    FROM cliente
    WHERE empresa.fecha_inicio_actividades IS NOT NULL
)
SELECT *, ((engagements * 100 + 6) // 12 * 0.01)::DECIMAL(18, 2) AS monthly_average,
       (sign(vat) * (((abs(vat)::DECIMAL(24, 2) * 100)::HUGEINT * engagements + 60000) // 120000))
           ::BIGINT AS vat_refund,
       CASE WHEN engagements > 60 THEN 'CLIENTE PREMIUM' WHEN engagements >= 36 THEN 'CLIENTE'
            ELSE 'CLIENTE POCO CONCURRIDO' END AS tier,
       CASE WHEN engagements > 60 THEN '1 ASESORÍA GRATIS'
            WHEN engagements >= 36 THEN '1 ASESORÍA 20% DE DESCUENTO'
            ELSE 'CAPTAR CLIENTE' END AS offer,
       2024::BIGINT AS report_year
FROM companies
ORDER BY company_name NULLS LAST, nro_cliente
