-- Counts of each report column's values by kind.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}},
report_columns AS (
    SELECT DISTINCT report_type, report_subtype, report_version, unnest(column_headers) AS name
    FROM sections
),
sizes AS (SELECT report_type, report_subtype, report_version, count(*) AS n_rows FROM data_rows GROUP BY ALL)
SELECT report_type, report_subtype, report_version, name AS column_name, n_rows,
    n_rows - count(raw) AS n_null, count(*) FILTER (raw = '') AS n_empty,
    count(*) FILTER (raw LIKE '"%"') AS n_quoted,
    count(whole) AS n_integer, count(number) AS n_number, count(moment) AS n_time,
    max(length(raw))::INT AS max_length
FROM report_columns JOIN sizes USING (report_type, report_subtype, report_version)
LEFT JOIN cells USING (report_type, report_subtype, report_version, name)
GROUP BY report_type, report_subtype, report_version, name, n_rows
