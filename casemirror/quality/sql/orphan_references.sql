WITH links(reference_name, parent, used) AS (
    SELECT 'tox_results.case_id', 'cases', list(case_id) FROM tox_results
    UNION ALL SELECT 'cases.certificate_id', 'death_certificates', list(certificate_id) FROM cases
    UNION ALL SELECT 'death_causes.certificate_id', 'death_certificates', list(certificate_id) FROM death_causes
    UNION ALL SELECT 'cases.name_id', 'person_names', list(name_id) FROM cases
    UNION ALL SELECT 'cases.pathologist_id', 'person_names', list(pathologist_id) FROM cases
    UNION ALL SELECT 'cases.assistant_id', 'person_names', list(assistant_id) FROM cases
    UNION ALL SELECT 'death_certificates.signed_by_id', 'person_names', list(signed_by_id) FROM death_certificates
    UNION ALL SELECT 'cases.home_address_id', 'addresses', list(home_address_id) FROM cases
    UNION ALL SELECT 'cases.incident_address_id', 'addresses', list(incident_address_id) FROM cases
    UNION ALL SELECT 'cases.death_address_id', 'addresses', list(death_address_id) FROM cases
    UNION ALL SELECT 'cases.manner_id', 'code_items', list(manner_id) FROM cases
    UNION ALL SELECT 'cases.sub_manner_id', 'code_items', list(sub_manner_id) FROM cases
    UNION ALL SELECT 'cases.gender_id', 'code_items', list(gender_id) FROM cases
    UNION ALL SELECT 'cases.ethnicity_id', 'code_items', list(ethnicity_id) FROM cases
    UNION ALL SELECT 'cases.homeless_id', 'code_items', list(homeless_id) FROM cases
    UNION ALL SELECT 'cases.death_org_id', 'code_items', list(death_org_id) FROM cases
    UNION ALL SELECT 'death_certificates.cause_of_hold_id', 'code_items', list(cause_of_hold_id) FROM death_certificates
    UNION ALL SELECT 'death_certificates.heroin_related_id', 'code_items', list(heroin_related_id) FROM death_certificates
    UNION ALL SELECT 'tox_results.range_id', 'code_items', list(range_id) FROM tox_results
), parents(parent, id) AS (
    SELECT 'cases', id FROM cases
    UNION ALL SELECT 'death_certificates', id FROM death_certificates
    UNION ALL SELECT 'person_names', id FROM person_names
    UNION ALL SELECT 'addresses', id FROM addresses
    UNION ALL SELECT 'code_items', id FROM code_items
), orphans AS (
    SELECT reference_name, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_values
    FROM (SELECT reference_name, parent, unnest(used) AS id FROM links) ANTI JOIN parents USING (parent, id)
    GROUP BY 1
)
SELECT reference_name, coalesce(len(used), 0) AS child_rows, coalesce(len(used) - list_count(used), 0) AS null_rows,
       coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_values, 0) AS orphan_values
FROM links LEFT JOIN orphans USING (reference_name)
