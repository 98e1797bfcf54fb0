WITH old AS (SELECT * EXCLUDE (row_no, page_no) FROM crashes SEMI JOIN last_crashes USING (row_no)),
new AS (
    SELECT * EXCLUDE (fetch_id, record_pos)
    FROM fetched_crashes
    QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY fetch_id DESC, record_pos DESC) = 1
)
SELECT 'untouched' AS change_kind, * FROM old ANTI JOIN new ON old.collision_id IS NOT DISTINCT FROM new.collision_id
UNION ALL
SELECT 'inserted', * FROM new ANTI JOIN old ON old.collision_id IS NOT DISTINCT FROM new.collision_id
UNION ALL
SELECT 'unchanged', * FROM (FROM new INTERSECT FROM old)
UNION ALL
SELECT 'updated', *
FROM (FROM new EXCEPT FROM old) AS changed
SEMI JOIN old ON old.collision_id IS NOT DISTINCT FROM changed.collision_id
