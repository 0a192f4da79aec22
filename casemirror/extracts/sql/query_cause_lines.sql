SELECT l.certificate_id, l.id AS cause_id, l.death_cause
FROM cases c JOIN death_causes l USING (certificate_id)
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
