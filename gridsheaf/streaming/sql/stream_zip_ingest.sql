-- The data rows of all archives, once all have arrived.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}}
SELECT path, line_no, publish_datetime, report_type, report_subtype, report_version, datarow
FROM data_rows JOIN files USING (path)
