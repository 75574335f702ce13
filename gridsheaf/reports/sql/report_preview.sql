-- The first ten rows of every report.
WITH lines AS (FROM report_lines),
{{sources/file_structure}}
SELECT report_type, report_subtype, report_version,
    row_number() OVER (
        PARTITION BY report_type, report_subtype, report_version ORDER BY path, line_no
    )::INT AS row_no,
    path, line_no, column_headers, datarow
FROM data_rows
WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
QUALIFY row_no <= 10
