SELECT nro_cliente,
       CASE WHEN coalesce(mail, '') = '' THEN 'MISSING'
            WHEN regexp_full_match(mail, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
                THEN 'VALID'
            ELSE 'MALFORMED' END AS status,
       if(contains(mail, '@'), mail[instr(mail, '@') + 1:], NULL) AS mail_domain
FROM cliente
