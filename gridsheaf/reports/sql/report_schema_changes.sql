-- The columns that only one of two successive versions of a report has.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
versions AS (
    SELECT *, lag(report_version) OVER w AS previous_version, lag(names) OVER w AS previous_names
    FROM (
        SELECT report_type, report_subtype, report_version, flatten(list(column_headers)) AS names
        FROM sections
        WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
        GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY report_type, report_subtype ORDER BY report_version)
)
SELECT report_type, report_subtype, report_version, column_name, previous_version,
    if(list_contains(names, column_name), 'added', 'removed') AS change
FROM (SELECT *, unnest(list_distinct(names || previous_names)) AS column_name FROM versions)
WHERE list_contains(names, column_name) <> list_contains(previous_names, column_name)
