SELECT * FROM crashes SEMI JOIN last_crashes USING (row_no)
