SELECT lower(table_name) AS table_name, table_id, count(DISTINCT id) AS changes, max(id) AS last_audit_id,
       first(case_number ORDER BY id DESC) AS case_number, max(dte) AS last_change
FROM audits
WHERE table_name IS NOT NULL AND table_id IS NOT NULL
GROUP BY 1, 2
