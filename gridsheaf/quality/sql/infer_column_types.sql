-- The type that nearly all values of each report column fit, beside that in the data model.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}},
counted AS (
    SELECT report_type, report_subtype, report_version, name AS column_name,
        count(*) AS n_values, count(whole) AS n_integer, count(number) AS n_number,
        count(moment) AS n_time
    FROM cells
    WHERE text IS NOT NULL
        AND report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
    GROUP BY ALL
)
SELECT report_type, report_subtype, report_version, column_name, n_values,
    CASE WHEN 100 * n_time >= 95 * n_values THEN 'time'
        WHEN 100 * n_number < 95 * n_values THEN 'text'
        WHEN 100 * n_integer >= 95 * n_values THEN 'integer' ELSE 'number' END AS inferred_type,
    value_type AS model_type
FROM counted LEFT JOIN model_columns USING (report_type, report_subtype, column_name)
