SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, title NULLS LAST)::INT AS fetch_no, title, year
FROM movies
QUALIFY fetch_no <= 2
