-- The rows, values and characters that each file gives to each report.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT report_type, report_subtype, report_version, path, count(DISTINCT line_no) AS n_rows,
    count(raw) AS n_values, coalesce(sum(length(raw)), 0)::BIGINT AS n_chars
FROM data_rows LEFT JOIN (SELECT path, line_no, raw FROM raw_cells) USING (path, line_no)
WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
GROUP BY ALL
