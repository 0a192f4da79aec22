WITH gathered AS (
    SELECT 'cases' AS table_name, *
    FROM (SELECT list(COLUMNS('^(case_num|c_case_num|incident_place|death_place|synopsis|narrative_det|scene_description)$')) FROM cases)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'person_names' AS table_name, *
    FROM (SELECT list(COLUMNS('^(first_name|middle_name|last_name|complete_name)$')) FROM person_names)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'addresses' AS table_name, *
    FROM (SELECT list(COLUMNS('^(addr|city|county|state_code|zip_code|latitude|longitude)$')) FROM addresses)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'death_certificates' AS table_name, *
    FROM (SELECT list(COLUMNS('^(cause_hold_other|other_cause|how_injury)$')) FROM death_certificates)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'death_causes' AS table_name, *
    FROM (SELECT list(COLUMNS('^(death_cause|onset_interval)$')) FROM death_causes)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'tox_results' AS table_name, *
    FROM (SELECT list(COLUMNS('^(test_name|analyte|result_text|units|specimen|qualitative_result|range_text|notes)$')) FROM tox_results)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
    UNION ALL
    SELECT 'code_items' AS table_name, *
    FROM (SELECT list(COLUMNS('^(list_name|code|description)$')) FROM code_items)
    UNPIVOT INCLUDE NULLS (texts FOR column_name IN (*))
), cells AS (
    SELECT table_name, column_name, true AS present, unnest(texts) AS body FROM gathered
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(body) AS null_values,
       count(*) FILTER (body = '') AS empty_values, count(DISTINCT body) AS distinct_values,
       max(length(body))::INT AS max_length, count(*) FILTER (length(body) > 255) AS over_255,
       count(*) FILTER (regexp_matches(body, '[\r\n\t’]')) AS values_changed,
       coalesce(sum(len(regexp_extract_all(body, '[\r\n\t’]'))), 0)::BIGINT AS characters_changed
FROM (SELECT table_name, column_name FROM gathered) LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
