SELECT destination, count(*) AS doctors
FROM {{service_assignment}}
GROUP BY destination
ORDER BY doctors DESC, destination
