SELECT min(row_no) AS first_row_no, count(*) AS n_crashes,
    printf(
        E'Give one coordinate pair.\nInput:\nlatitude: %s\nlongitude: %s\nborough: %s\nzip_code: %s\n'
        || E'on_street_name: %s\noff_street_name: %s\ncross_street_name: %s\n',
        shown[1], shown[2], shown[3], shown[4], shown[5], shown[6], shown[7]
    ) AS request_text
FROM (SELECT *, [coalesce(x, 'None') FOR x IN request] AS shown FROM unplaced_crashes)
GROUP BY request, shown
