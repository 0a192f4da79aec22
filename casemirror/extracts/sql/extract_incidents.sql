SELECT c.case_num, h.description AS housing_status, c.incident_place AS event_place_type,
       a.addr AS event_addr, a.city AS event_city, a.zip_code AS event_zip, a.county AS event_county
FROM cases c
LEFT JOIN code_items h ON h.id = c.homeless_id
LEFT JOIN addresses a ON a.id = c.incident_address_id
WHERE left(c.case_num, 2) IN ('18', '19', '20', '21')
