WITH RECURSIVE dense AS (
    SELECT [floor(lat * 256)::BIGINT, floor(lon * 256)::BIGINT] AS cell, count(*) AS n_crashes
    FROM current_crashes
    WHERE on_map
    GROUP BY cell
    QUALIFY n_crashes * count(*) OVER () >= 2 * sum(n_crashes) OVER ()
),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM dense AS a JOIN dense AS b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
lowest(cell, region) USING KEY (cell) AS (
    SELECT cell, cell FROM dense
    UNION ALL
    SELECT other, min(lowest.region)
    FROM lowest JOIN touching USING (cell)
    JOIN recurring.lowest AS known ON known.cell = other AND lowest.region < known.region
    GROUP BY other
)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, n_crashes, region[1] AS region_y, region[2] AS region_x,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(n_crashes) OVER (PARTITION BY region)::BIGINT AS region_crashes
FROM dense JOIN lowest USING (cell)
