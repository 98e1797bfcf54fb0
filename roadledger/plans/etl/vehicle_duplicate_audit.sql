SELECT row_no, row_no = min(row_no) OVER same_key AS kept, * EXCLUDE (row_no)
FROM keyed_vehicles
WINDOW same_key AS (PARTITION BY merge_key_vehicle)
QUALIFY count(*) OVER same_key > 1
