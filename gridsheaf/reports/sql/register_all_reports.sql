-- The view of each report, with its number of columns and rows.
WITH {{sources/all_files}},
widths AS (
    SELECT report_type, report_subtype, report_version,
        len(list_distinct(flatten(list(column_headers))))::INT AS n_columns
    FROM sections
    WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
    GROUP BY ALL
),
heights AS (SELECT report_type, report_subtype, report_version, count(*) AS n FROM data_rows GROUP BY ALL)
SELECT report_type, report_subtype, report_version,
    name || if(use_no = 1, '', '_dup' || use_no) AS view_name,
    n_columns, coalesce(n, 0) AS n_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(name) ORDER BY report_type, report_subtype) AS use_no
    FROM (SELECT *, concat_ws('_', report_type, report_subtype, report_version) AS name FROM widths)
) LEFT JOIN heights USING (report_type, report_subtype, report_version)
