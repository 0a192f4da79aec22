WITH labelled AS (
    SELECT c.id, narrative_det, drug_related
    FROM cases c JOIN death_certificates d ON d.id = c.certificate_id
    WHERE narrative_det IS NOT NULL AND drug_related IS NOT NULL
), totals AS (
    SELECT count(*) FILTER (drug_related) AS p, count(*) FILTER (NOT drug_related) AS n FROM labelled
), terms AS (
    SELECT lower(word) AS term, count(DISTINCT id) FILTER (drug_related) AS a, count(DISTINCT id) FILTER (NOT drug_related) AS b
    FROM (SELECT id, drug_related, unnest(regexp_extract_all(narrative_det, '[A-Za-z]{3,}')) AS word FROM labelled)
    GROUP BY 1
)
SELECT term, a AS overdose_cases, b AS other_cases,
       ln((a + 0.5) / (p - a + 0.5)) - ln((b + 0.5) / (n - b + 0.5)) AS log_odds
FROM terms, totals
WHERE a + b >= 5
