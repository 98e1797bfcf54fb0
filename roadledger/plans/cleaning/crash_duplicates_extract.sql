SELECT row_number() OVER (ORDER BY collision_id NULLS LAST, row_no) AS sort_pos, * EXCLUDE (page_no)
FROM (FROM crashes QUALIFY count(*) OVER (PARTITION BY collision_id) > 1)
