-- The files that meet each comparison of their publish time with the start of the quarter.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
counted AS (SELECT path, count(*) AS n FROM data_rows GROUP BY path)
SELECT unnest(CASE
        WHEN publish_datetime < TIMESTAMP '2025-04-01' THEN ['lt', 'le']
        WHEN publish_datetime = TIMESTAMP '2025-04-01' THEN ['le', 'eq', 'ge']
        WHEN publish_datetime > TIMESTAMP '2025-04-01' THEN ['ge', 'gt']
    END) AS comparison,
    path, publish_datetime, coalesce(n, 0) AS n_rows
FROM files LEFT JOIN counted USING (path)
