SELECT c.collision_id, count(donor.row_no) AS n_donors, median(donor.lat) AS filled_lat, median(donor.lon) AS filled_lon
FROM current_crashes AS c
LEFT JOIN (FROM current_crashes WHERE usable) AS donor ON donor.streets = c.streets
WHERE NOT c.usable
GROUP BY c.collision_id
