-- Every section with its place, columns and row count.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
counted AS (SELECT path, section_line, count(*) AS n FROM data_rows GROUP BY ALL)
SELECT path, section_line AS line_no,
    row_number() OVER (PARTITION BY path ORDER BY section_line)::INT AS section_no,
    report_id, publish_datetime, report_type, report_subtype, report_version, column_headers,
    coalesce(n, 0) AS n_rows
FROM sections JOIN files USING (path) LEFT JOIN counted USING (path, section_line)
