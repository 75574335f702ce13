-- The status of each file, once all lines have arrived.
WITH lines AS (FROM report_lines),
{{sources/file_structure}}
SELECT path, n_lines, declared_lines,
    CASE WHEN complete THEN 'complete' WHEN header_line IS NULL THEN 'no_header'
        WHEN footer_line IS NULL THEN 'no_footer' WHEN declared_lines IS NULL THEN 'bad_count'
        WHEN n_lines < declared_lines THEN 'short' ELSE 'long'
    END AS status
FROM files
