SELECT * EXCLUDE (source) FROM wide_rows WHERE source = 'feed'
