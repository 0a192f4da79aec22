WITH counties AS (
    SELECT id, nullif(lower(trim(county, ' ')), '') AS county FROM addresses
)
SELECT h.county AS home_county, i.county AS incident_county, p.county AS death_county,
       count(*) AS deaths, count(*) FILTER (drug_related) AS overdose_deaths
FROM cases c
LEFT JOIN counties h ON h.id = c.home_address_id
LEFT JOIN counties i ON i.id = c.incident_address_id
LEFT JOIN counties p ON p.id = c.death_address_id
LEFT JOIN death_certificates d ON d.id = c.certificate_id
GROUP BY 1, 2, 3
