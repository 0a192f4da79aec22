WITH held AS (
    SELECT description AS pending_reason, entered_date, date_completed::DATE AS completed
    FROM cases c
    JOIN death_certificates d ON d.id = c.certificate_id
    LEFT JOIN code_items i ON i.id = d.cause_of_hold_id
    WHERE entered_date IS NOT NULL
), calendar AS (
    SELECT pending_reason, moment::DATE AS backlog_date
    FROM (SELECT DISTINCT pending_reason FROM held),
         generate_series(DATE '2018-01-01', DATE '2022-08-31', INTERVAL 1 DAY) moments(moment)
)
SELECT c.*, count(entered_date) AS open_cases, avg(backlog_date - entered_date) AS mean_days_open
FROM calendar c
LEFT JOIN held h ON h.pending_reason IS NOT DISTINCT FROM c.pending_reason
    AND entered_date <= backlog_date AND coalesce(completed, DATE '9999-12-31') > backlog_date
GROUP BY ALL
