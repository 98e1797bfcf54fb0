WITH summed AS (
    SELECT collision_id, counts[1] AS injured, counts[2] AS killed,
        counts[3] + counts[5] + counts[7] AS injured_by_role, counts[4] + counts[6] + counts[8] AS killed_by_role,
        (SELECT count(DISTINCT unique_id) FROM persons WHERE collision_id = c.collision_id) AS n_people
    FROM current_crashes AS c
)
SELECT *,
    if(injured <> injured_by_role, ['injured_sum'], []) || if(killed <> killed_by_role, ['killed_sum'], [])
        || if(injured + killed > n_people, ['too_few_people'], []) AS problems
FROM summed
WHERE problems <> []
