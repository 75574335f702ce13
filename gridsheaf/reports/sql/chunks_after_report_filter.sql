-- Chunks of 100 rows, counted over the rows of two reports only.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS rows_before
    FROM data_rows JOIN files USING (path)
    WHERE report_subtype IN ('UNIT_SOLUTION', 'BIDPEROFFER')
)
SELECT path, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    report_subtype, report_version, count(*) AS n_rows
FROM numbered
GROUP BY path, section_line, report_subtype, report_version,
    if(text_bytes >= 20000, rows_before // 100, 0)
