WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM cases a JOIN cases b USING (certificate_id)
    UNION SELECT a.id, b.id FROM cases a JOIN cases b USING (name_id)
    UNION SELECT a.id, b.id FROM cases a JOIN cases b USING (case_num) WHERE case_num <> ''
), reached AS (
    SELECT id, id AS other FROM cases
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS case_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
