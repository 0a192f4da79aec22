WITH live AS (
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
)
SELECT c.id AS case_id, c.case_num, c.death_date, c.age_years,
       (SELECT description FROM code_items WHERE id = c.gender_id) AS gender,
       (SELECT description FROM code_items WHERE id = c.homeless_id) AS housing_status,
       (SELECT description FROM code_items WHERE id = c.manner_id) AS manner,
       (SELECT zip_code FROM addresses WHERE id = c.incident_address_id) AS incident_zip,
       (SELECT string_agg(death_cause, ' | ' ORDER BY l.id) FROM death_causes l WHERE l.certificate_id = d.id) AS causes,
       (SELECT string_agg(analyte, ' | ' ORDER BY analyte) FROM findings WHERE case_id = c.id) AS analytes,
       (SELECT count(*) FROM findings WHERE case_id = c.id)::INT AS analyte_count
FROM cases c
JOIN death_certificates d ON d.id = c.certificate_id AND d.drug_related
