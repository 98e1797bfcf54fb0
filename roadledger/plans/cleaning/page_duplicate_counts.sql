SELECT page_no, count(*) AS n_rows, count(*) FILTER (within_page OR seen_before) AS n_any,
    count(*) FILTER (within_page) AS n_within, count(*) FILTER (seen_before) AS n_overlap
FROM page_flags
GROUP BY page_no
