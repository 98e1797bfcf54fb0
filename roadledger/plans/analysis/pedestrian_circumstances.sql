SELECT area AS borough, coalesce(day_part, 'Unknown') AS hour_classification, doing.known AS ped_action,
    count(*) AS n_pedestrians, count(DISTINCT collision_id) AS n_crashes, median(age) AS median_age
FROM parsed_persons AS p
JOIN current_crashes USING (collision_id)
JOIN labels AS doing ON doing.raw IS NOT DISTINCT FROM p.ped_action
WHERE person_type IN (SELECT raw FROM labels WHERE label = 'PEDESTRIAN')
GROUP BY ALL
