SELECT upper(trim(coalesce(case_num, c_case_num), ' ')) AS case_num, count(*) AS case_count,
       min(id) AS first_id, max(id) AS last_id, count(DISTINCT certificate_id) AS certificates,
       min(entered_date) AS first_entered, max(entered_date) AS last_entered
FROM cases
WHERE trim(coalesce(case_num, c_case_num), ' ') <> ''
GROUP BY 1
HAVING count(*) >= 2
