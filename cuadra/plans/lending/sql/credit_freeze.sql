WITH accounts AS (
    SELECT *, EXISTS (
        FROM credito_cliente l JOIN cuota_credito USING (nro_solic_credito)
        WHERE l.nro_cliente = c.nro_cliente
          AND DATE '2025-12-15' - fecha_venc_cuota > 90 AND saldo_por_pagar > 0
    ) AS frozen
    FROM cliente c
)
SELECT nro_cliente, if(frozen, 'B', estado) AS estado,
       if(frozen AND credito > greatest(saldo, 0), greatest(saldo, 0), credito) AS credito, saldo
FROM accounts
