SELECT row_no, crashes.page_no, within_page, seen_before, crashes.* EXCLUDE (row_no, page_no)
FROM crashes JOIN page_flags USING (row_no)
WHERE within_page OR seen_before
