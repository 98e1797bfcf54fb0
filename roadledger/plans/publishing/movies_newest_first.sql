SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, title NULLS LAST) AS sort_pos, title, year FROM movies
