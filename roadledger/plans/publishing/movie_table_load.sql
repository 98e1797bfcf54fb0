SELECT row_number() OVER (ORDER BY year NULLS FIRST, title NULLS FIRST, score NULLS FIRST) AS sort_pos, *
FROM (FROM movies UNION ALL VALUES ('The Kettle''s Errand', 1968, 6.5), ('A Detour, Twice', 1994, 7.1))
