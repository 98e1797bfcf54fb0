SELECT count(latitude) < count(*) AS latitude_has_nulls, count(longitude) < count(*) AS longitude_has_nulls,
    latitude_has_nulls OR longitude_has_nulls AS any_nulls,
    count(*) AS n_total, count(*) FILTER (NOT usable) AS n_bad, count(*) FILTER (usable) AS n_usable
FROM first_crashes
