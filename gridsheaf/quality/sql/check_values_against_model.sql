-- The missing keys and mistyped values, by the data model.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}},
checks AS (
    SELECT path, line_no, column_name AS name, report_subtype, value_type, in_key
    FROM data_rows JOIN model_columns USING (report_type, report_subtype)
)
SELECT path, line_no, name AS column_name, report_subtype, raw AS raw_value,
    if(text IS NULL, 'missing_key', 'bad_type') AS problem
FROM checks LEFT JOIN cells USING (path, line_no, name, report_subtype)
WHERE CASE WHEN text IS NULL THEN in_key
    WHEN value_type = 'number' THEN number IS NULL
    WHEN value_type = 'integer' THEN whole IS NULL
    WHEN value_type = 'time' THEN moment IS NULL END
