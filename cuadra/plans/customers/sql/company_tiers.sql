SELECT tier, count(*) AS companies, sum(engagements)::BIGINT AS engagements,
       sum(vat_refund)::BIGINT AS vat_refund
FROM {{advised_companies}}
WHERE age_years >= 1
GROUP BY tier
