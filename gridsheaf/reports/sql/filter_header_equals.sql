-- The files that meet each of eight tests on their header.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
counted AS (SELECT path, count(*) AS n FROM data_rows GROUP BY path),
matches (filter_name, path) AS (
    SELECT 'system', path FROM files WHERE system = 'GRID.STANDBY'
    UNION ALL SELECT 'report_id', path FROM files WHERE report_id = 'TRADING_RESULTS'
    UNION ALL SELECT 'report_from', path FROM files WHERE report_from = 'SETTLEMENTS'
    UNION ALL SELECT 'report_to', path FROM files WHERE report_to = 'DESK2'
    UNION ALL SELECT 'id1', path FROM files WHERE id1 = '0000000000000001'
    UNION ALL SELECT 'id2', path FROM files WHERE id2 = ''
    UNION ALL SELECT 'id3', path FROM files WHERE id3 = '0000000020250401'
    UNION ALL SELECT 'absent', path FROM files WHERE report_id = 'XXX'
)
SELECT filter_name, path, coalesce(n, 0) AS n_rows FROM matches LEFT JOIN counted USING (path)
