WITH spellings AS (
    SELECT stated AS spelling, count(*) AS n FROM kept_vehicles JOIN labels ON raw = vehicle_type GROUP BY stated
)
SELECT a.spelling, a.n AS n_vehicles, b.spelling AS canonical_type, b.n AS n_canonical
FROM spellings AS a JOIN spellings AS b ON length(b.spelling) BETWEEN length(a.spelling) - 1 AND length(a.spelling) + 1
WHERE list_bool_or([
    left(a.spelling, cut) = left(b.spelling, cut) AND (
        a.spelling[cut + 2:] IN (b.spelling[cut + 1:], b.spelling[cut + 2:])
        OR a.spelling[cut + 1:] = b.spelling[cut + 2:]
    ) FOR cut IN range(length(a.spelling) + 1)
])
QUALIFY row_number() OVER (PARTITION BY a.spelling ORDER BY b.n DESC, b.spelling) = 1
