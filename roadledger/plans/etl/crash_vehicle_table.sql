SELECT * EXCLUDE (source) FROM crash_vehicle_rows WHERE source = 'landed'
