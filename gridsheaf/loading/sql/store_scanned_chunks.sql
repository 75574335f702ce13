-- The chunks that a scan of all plain and zipped files stores, counted per report.
WITH {{sources/all_files}},
chunks AS (
    SELECT path, report_type, report_subtype, report_version, count(*) AS n
    FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS rows_before
        FROM data_rows JOIN all_files USING (path)
    )
    GROUP BY path, section_line, report_type, report_subtype, report_version,
        if(file_size >= 1048576, rows_before // 50000, 0)
)
SELECT report_type, report_subtype, report_version, count(DISTINCT path) AS n_files,
    count(*) AS n_chunks, sum(n)::BIGINT AS n_rows, max(n) AS max_chunk_rows
FROM chunks GROUP BY ALL
