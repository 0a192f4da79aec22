WITH weeks AS (
    SELECT coalesce(nullif(lower(trim(a.county, ' ')), ''), 'unknown') AS county, date_trunc('week', death_date)::DATE AS week_start,
           count(*) AS deaths
    FROM cases c
    JOIN death_certificates d ON d.id = c.certificate_id AND d.drug_related
    LEFT JOIN addresses a ON a.id = c.incident_address_id
    WHERE death_date IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT *, (SELECT coalesce(sum(deaths), 0) / 8 FROM weeks p
               WHERE p.county = w.county AND w.week_start - p.week_start BETWEEN 7 AND 56) AS baseline
    FROM weeks w
)
SELECT *, deaths >= 3 AND deaths > 2 * baseline AS alert FROM compared
