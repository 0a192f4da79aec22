WITH matched AS (
    SELECT c.* REPLACE (coalesce(c.case_num, c.c_case_num) AS case_num),
           unnest(CASE WHEN len(c.race_codes) > 0 THEN c.race_codes ELSE [NULL] END) AS race_code
    FROM cases c JOIN death_certificates d ON d.id = c.certificate_id
    WHERE d.cause_hold_other ILIKE '%cov%' AND d.cause_hold_other ILIKE '%vac%'
), numbers AS (
    SELECT m.case_num, coalesce(m.entered_date, DATE '0001-01-01') AS known_from, count(*) AS weight,
           min(coalesce(m.entered_date, DATE '0001-01-01')) OVER (PARTITION BY m.case_num) AS first_known
    FROM matched m
    LEFT JOIN code_items r ON r.code = m.race_code
    LEFT JOIN death_causes l ON l.certificate_id = m.certificate_id
    GROUP BY m.case_num, m.entered_date
), runs(run_number, run_date, previous_date) AS (
    VALUES (1, DATE '2021-05-31', NULL), (2, DATE '2021-12-15', DATE '2021-05-31'),
           (3, DATE '2022-09-01', DATE '2021-12-15'), (4, DATE '2022-09-01', DATE '2021-12-15')
), seen AS (
    SELECT *, weight IS NOT NULL AND coalesce(first_known > previous_date, true) AS is_new
    FROM runs LEFT JOIN numbers ON known_from <= run_date
)
SELECT run_number, run_date,
       'KeywordCaseSnapshot_' || strftime(run_date, '%d%m%Y') AS snapshot_name,
       'KeywordCaseSnapshot_' || strftime(previous_date, '%d%m%Y') AS previous_name,
       coalesce(sum(weight), 0)::BIGINT AS total_rows,
       coalesce(sum(weight) FILTER (is_new), 0)::BIGINT AS new_rows,
       count(DISTINCT [case_num]) FILTER (is_new) AS new_cases
FROM seen
GROUP BY run_number, run_date, previous_date
