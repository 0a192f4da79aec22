SELECT c.case_num, c.death_place, h.description AS hospital, a.addr AS address, a.city, a.zip_code, a.county, a.state_code
FROM cases c
LEFT JOIN code_items h ON h.id = c.death_org_id
LEFT JOIN addresses a ON a.id = c.death_address_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
