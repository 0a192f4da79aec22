SELECT c.case_num, n.last_name AS name_last, n.first_name AS name_first, c.scene_description AS case_narrative,
       c.death_date, c.birth_date, c.age_years, g.description AS gender,
       (SELECT string_agg(DISTINCT description, ', ' ORDER BY description)
        FROM code_items WHERE list_contains(c.race_codes, code)) AS race,
       e.description AS ethnicity, a.addr AS address, a.city, a.county, a.state_code, a.zip_code
FROM cases c
LEFT JOIN person_names n ON n.id = c.name_id
LEFT JOIN code_items g ON g.id = c.gender_id
LEFT JOIN code_items e ON e.id = c.ethnicity_id
LEFT JOIN addresses a ON a.id = c.home_address_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
