WITH months AS (
    SELECT coalesce(nullif(lower(trim(a.county, ' ')), ''), 'unknown') AS county, date_trunc('month', death_date)::DATE AS death_month,
           count(*) AS deaths, count(*) FILTER (drug_related) AS overdose_deaths, count(*) - count(drug_related) AS undecided
    FROM cases c
    LEFT JOIN death_certificates d ON d.id = c.certificate_id
    LEFT JOIN addresses a ON a.id = c.incident_address_id
    WHERE death_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, overdose_deaths / nullif(deaths - undecided, 0) AS overdose_share,
       (SELECT sum(overdose_deaths) FROM months p
        WHERE p.county = m.county AND date_diff('month', p.death_month, m.death_month) BETWEEN 0 AND 11
       )::BIGINT AS overdose_12_months
FROM months m
