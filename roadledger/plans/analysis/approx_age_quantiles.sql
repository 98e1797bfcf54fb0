SELECT person.known AS person_type, injury.known AS bodily_injury, count(*) AS n_persons,
    quantile_disc(age, 0.05) AS age_p05, quantile_disc(age, 0.25) AS age_p25, quantile_disc(age, 0.5) AS age_p50,
    quantile_disc(age, 0.75) AS age_p75, quantile_disc(age, 0.95) AS age_p95
FROM parsed_persons AS p
JOIN labels AS person ON person.raw IS NOT DISTINCT FROM p.person_type
JOIN labels AS injury ON injury.raw IS NOT DISTINCT FROM p.bodily_injury
WHERE age IS NOT NULL
GROUP BY ALL
