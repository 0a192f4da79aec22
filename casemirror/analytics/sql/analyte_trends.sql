WITH live AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(result_text AS DOUBLE))
                THEN try_cast(result_text AS DOUBLE) END AS amount
    FROM tox_results
    WHERE NOT is_deleted
), findings AS (
    SELECT DISTINCT case_id, lower(trim(analyte, ' ')) AS analyte
    FROM live
    WHERE analyte IS NOT NULL AND (lower(trim(result_text, ' ')) = 'positive' OR amount > 0)
), quarters AS (
    SELECT id AS case_id, date_trunc('quarter', death_date)::DATE AS quarter_start FROM cases WHERE death_date IS NOT NULL
), positive AS (
    SELECT analyte, quarter_start, count(*) AS positive_cases FROM findings JOIN quarters USING (case_id) GROUP BY 1, 2
), tested AS (
    SELECT quarter_start, count(DISTINCT case_id) AS tested_cases FROM live JOIN quarters USING (case_id) GROUP BY 1
)
SELECT p.*, tested_cases, p.positive_cases / tested_cases AS positive_share, coalesce(b.positive_cases, 0) AS previous_cases,
       p.quarter_start = min(p.quarter_start) OVER (PARTITION BY p.analyte) AS is_first
FROM positive p
JOIN tested t ON t.quarter_start = p.quarter_start
LEFT JOIN positive b ON b.analyte = p.analyte AND b.quarter_start = p.quarter_start - INTERVAL 3 MONTH
