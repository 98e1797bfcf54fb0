SELECT * FROM page_flags WHERE within_page OR seen_before
