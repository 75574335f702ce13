-- The stored chunks as data rows: a chunk is a section, and each element of its data a row.
data_rows AS (
    SELECT original_filename AS path, chunk_id AS section_line,
        report_type, report_subtype, report_version, column_headers,
        generate_subscripts(data, 1) AS line_no, unnest(data) AS datarow
    FROM report_chunks
)
