WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM parsed_persons WHERE collision_id = v.collision_id AND rode_in = v.unique_id) AS n_persons
    FROM kept_vehicles AS v
),
fleets AS (
    SELECT collision_id, sum(n_persons)::BIGINT AS n_linked,
        list(struct_pack(unique_id, vehicle_type, n_persons) ORDER BY row_no) AS entries
    FROM counted
    GROUP BY collision_id
)
SELECT collision_id, crash_date, borough, coalesce(n_all, 0) AS n_persons,
    n_persons - coalesce(n_linked, 0) AS n_unlinked, coalesce(entries, []) AS vehicle_list
FROM current_crashes
LEFT JOIN (SELECT collision_id, count(*) AS n_all FROM persons GROUP BY collision_id) USING (collision_id)
LEFT JOIN fleets USING (collision_id)
