WITH RECURSIVE contacts AS (
    SELECT nro_cliente, celular::VARCHAR AS contact FROM cliente
    UNION ALL
    SELECT nro_cliente, lower(trim(mail, ' ')) FROM cliente WHERE contains(mail, '@')
), spokes AS (
    SELECT nro_cliente, min(nro_cliente) OVER (PARTITION BY contact) AS hub
    FROM contacts WHERE contact IS NOT NULL
    QUALIFY nro_cliente <> hub
), links (a, b) AS (
    SELECT nro_cliente, hub FROM spokes UNION SELECT hub, nro_cliente FROM spokes
), reach (nro_cliente, origin) AS (
    SELECT hub, hub FROM spokes
    UNION
    SELECT b, origin FROM reach JOIN links ON a = nro_cliente WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT nro_cliente, min(origin) AS group_id FROM reach GROUP BY nro_cliente)
