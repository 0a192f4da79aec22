SELECT c.case_num, d.id AS certificate_id, d.other_cause AS cause_other,
       (SELECT description FROM code_items WHERE id = d.cause_of_hold_id) AS pending_reason,
       d.how_injury AS injury_description,
       (SELECT description FROM code_items WHERE id = d.heroin_related_id) AS heroin_related,
       (SELECT description FROM code_items WHERE id = c.manner_id) AS manner,
       (SELECT description FROM code_items WHERE id = c.sub_manner_id) AS sub_manner,
       d.drug_related AS probable_od,
       (SELECT complete_name FROM person_names WHERE id = c.pathologist_id) AS pathologist,
       (SELECT complete_name FROM person_names WHERE id = c.assistant_id) AS assistant,
       signer.complete_name AS signed_by,
       unnest(CASE WHEN len(signer.categories) > 0 THEN signer.categories ELSE [NULL] END) AS signed_by_category
FROM cases c
LEFT JOIN death_certificates d ON d.id = c.certificate_id
LEFT JOIN person_names signer ON signer.id = d.signed_by_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
