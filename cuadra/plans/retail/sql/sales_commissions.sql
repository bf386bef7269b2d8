SELECT folio, strftime(fecha_venta, '%d/%m/%Y') AS sale_date, id_emp,
       concat(pnombre, ' ', appaterno) AS seller_name, k.nombre AS payment_method, total,
       round(total::DECIMAL(24, 2) * vendedor.comision, 2)::DECIMAL(20, 2) AS commission
FROM (SELECT DISTINCT ON (folio) * FROM venta ORDER BY folio, revision DESC)
JOIN empleado USING (id_emp)
JOIN catalogo k ON k.campo = 'codpago' AND k.codigo = codpago
WHERE vendedor IS NOT NULL
ORDER BY total DESC NULLS FIRST, folio
