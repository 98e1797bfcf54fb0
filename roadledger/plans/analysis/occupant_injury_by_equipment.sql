SELECT kind.known AS vehicle_type, equipment.known AS safety_equipment, injury.known AS bodily_injury,
    count(*) AS n_persons, n_persons / sum(n_persons) OVER (PARTITION BY kind.known, equipment.known) AS injury_share
FROM parsed_persons AS p
JOIN kept_vehicles AS v ON v.collision_id = p.collision_id AND v.unique_id = rode_in
JOIN labels AS kind ON kind.raw IS NOT DISTINCT FROM v.vehicle_type
JOIN labels AS equipment ON equipment.raw IS NOT DISTINCT FROM p.safety_equipment
JOIN labels AS injury ON injury.raw IS NOT DISTINCT FROM p.bodily_injury
JOIN labels AS person ON person.raw IS NOT DISTINCT FROM p.person_type AND person.known <> 'PEDESTRIAN'
GROUP BY kind.known, equipment.known, injury.known
