SELECT * FROM pinned_records
