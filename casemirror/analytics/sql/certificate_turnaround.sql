WITH durations AS (
    SELECT pathologist_id, year(entered_date)::INT AS entered_year, date_completed,
           CASE WHEN date_completed::DATE >= entered_date THEN date_completed::DATE - entered_date END AS duration
    FROM cases c JOIN death_certificates d ON d.id = c.certificate_id
    WHERE entered_date IS NOT NULL
)
SELECT pathologist_id, entered_year, complete_name AS pathologist, count(*) AS case_count,
       count(*) - count(date_completed) AS pending, count(duration) AS completed,
       quantile_cont(duration, 0.5) AS median_days, quantile_cont(duration, 0.9) AS p90_days, max(duration)::INT AS max_days
FROM durations LEFT JOIN person_names ON id = pathologist_id
GROUP BY 1, 2, 3
