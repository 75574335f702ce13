-- The true number of distinct values of each report column, to hold the estimates against.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT report_type, report_subtype, report_version, name AS column_name,
    count(*) AS n_values, count(DISTINCT raw) AS n_distinct
FROM raw_cells
WHERE raw IS NOT NULL
    AND report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
GROUP BY ALL
