WITH customers AS (
    SELECT credito, saldo, (saldo::DECIMAL(24, 2) * 100)::HUGEINT * sign(credito) AS used,
           (abs(credito)::DECIMAL(24, 2) * 100)::HUGEINT AS allowed
    FROM cliente
    WHERE estado = 'A'
), classes AS (
    SELECT CASE WHEN coalesce(allowed, 0) = 0 THEN 'Sin crédito asignado'
                WHEN 2 * used < allowed THEN 'Bueno'
                WHEN 5 * used <= 4 * allowed THEN 'Regular' ELSE 'Crítico' END AS credit_class,
           count(*) AS customers,
           coalesce(sum(saldo), 0) AS balances, coalesce(sum(credito), 0) AS limits
    FROM customers
    GROUP BY credit_class
)
SELECT credit_class, customers,
       (sign(balances) * (((200 * abs(balances))::HUGEINT + customers) // (2 * customers)) * 0.01)
           ::DECIMAL(18, 2) AS avg_balance,
       (sign(limits) * (((200 * abs(limits))::HUGEINT + customers) // (2 * customers)) * 0.01)
           ::DECIMAL(18, 2) AS avg_credit,
       balances::DECIMAL(28, 2) AS total_balance
FROM classes
ORDER BY customers DESC, credit_class
