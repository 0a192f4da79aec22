SELECT t.case_id, count(*) AS rows_before, count(s.id) AS rows_deleted, count(*) - count(s.id) AS rows_after
FROM tox_results_copy t
LEFT JOIN tox_results s ON s.id = t.id AND s.is_deleted
GROUP BY 1
