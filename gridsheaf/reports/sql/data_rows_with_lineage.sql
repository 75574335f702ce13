-- Every data row, numbered within its file.
WITH lines AS (FROM report_lines),
{{sources/file_structure}}
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) AS row_no,
    publish_datetime, report_type, report_subtype, report_version, datarow
FROM data_rows JOIN files USING (path)
