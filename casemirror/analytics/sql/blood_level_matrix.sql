WITH live AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(result_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(result_text AS DOUBLE))
                THEN try_cast(result_text AS DOUBLE) END AS amount
    FROM tox_results
    WHERE NOT is_deleted
)
SELECT case_id, count(*) AS blood_results,
       max(amount) FILTER (lower(trim(analyte, ' ')) = 'fentanyl' AND units IN ('ng/mL', 'µg/L')) AS fentanyl,
       max(amount) FILTER (lower(trim(analyte, ' ')) = 'methamphetamine' AND units IN ('ng/mL', 'µg/L')) AS methamphetamine,
       max(amount) FILTER (lower(trim(analyte, ' ')) = 'cocaine' AND units IN ('ng/mL', 'µg/L')) AS cocaine,
       max(amount) FILTER (lower(trim(analyte, ' ')) = 'morphine' AND units IN ('ng/mL', 'µg/L')) AS morphine,
       max(amount) FILTER (lower(trim(analyte, ' ')) = 'oxycodone' AND units IN ('ng/mL', 'µg/L')) AS oxycodone,
       max(amount) FILTER (lower(trim(analyte, ' ')) = 'ethanol' AND units = 'g/100mL') AS ethanol
FROM live
WHERE case_id IS NOT NULL AND specimen ILIKE '%blood%'
GROUP BY 1
