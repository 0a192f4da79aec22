SELECT c.id AS case_id, c.case_num, count(a.id) AS changes, count(DISTINCT lower(table_name)) AS tables_changed,
       min(dte) AS first_change, max(dte) AS last_change, count(*) FILTER (dte > date_completed) AS changes_after_completion
FROM cases c
LEFT JOIN death_certificates d ON d.id = c.certificate_id
LEFT JOIN (SELECT DISTINCT * FROM audits) a ON a.case_number = c.case_num
GROUP BY 1, 2
