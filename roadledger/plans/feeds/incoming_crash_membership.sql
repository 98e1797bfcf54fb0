SELECT fetch_id, record_pos, collision_id, EXISTS (FROM crashes WHERE collision_id = f.collision_id) AS already_stored
FROM fetched_crashes AS f
