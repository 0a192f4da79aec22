WITH points AS (
    SELECT try_cast(latitude AS DECIMAL(30, 15)) AS lat, try_cast(longitude AS DECIMAL(30, 15)) AS lon
    FROM cases c
    JOIN death_certificates d ON d.id = c.certificate_id AND d.drug_related
    JOIN addresses a ON a.id = c.incident_address_id
    WHERE regexp_full_match(trim(latitude, ' '), '-?[0-9]{1,3}([.][0-9]{1,15})?')
      AND regexp_full_match(trim(longitude, ' '), '-?[0-9]{1,3}([.][0-9]{1,15})?')
), cells AS (
    SELECT floor(lat * 100)::INT AS lat_cell, floor(lon * 100)::INT AS lon_cell, count(*) AS deaths
    FROM points
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY 1, 2
)
SELECT c.*, sum(n.deaths)::BIGINT AS nearby_deaths
FROM cells c
JOIN cells n ON n.lat_cell BETWEEN c.lat_cell - 1 AND c.lat_cell + 1 AND n.lon_cell BETWEEN c.lon_cell - 1 AND c.lon_cell + 1
GROUP BY ALL
