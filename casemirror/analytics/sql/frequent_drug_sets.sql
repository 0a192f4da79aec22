WITH RECURSIVE live AS (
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
), found AS (
    SELECT f.*
    FROM cases c
    JOIN death_certificates d ON d.id = c.certificate_id AND d.drug_related
    JOIN findings f ON f.case_id = c.id
), total AS (
    SELECT count(DISTINCT case_id) AS n FROM found
), held AS (
    SELECT case_id, [analyte] AS members FROM found
    UNION ALL
    SELECT case_id, list_append(members, analyte)
    FROM held JOIN found USING (case_id), total
    WHERE analyte > members[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY members, analyte) >= greatest(300, n)
)
SELECT array_to_string(members, ' | ') AS analytes, len(members)::INT AS set_size, count(*) AS case_count,
       count(*) / n AS support
FROM held, total
WHERE len(members) >= 2
GROUP BY members, n
