-- One row per stored row and column name.
WITH {{sources/chunk_structure}}
SELECT section_line AS chunk_id, line_no::INT AS row_no, column_no::INT AS column_no,
    report_subtype, column_headers[column_no] AS column_name, datarow[column_no] AS raw_value
FROM (SELECT *, generate_subscripts(column_headers, 1) AS column_no FROM data_rows)
