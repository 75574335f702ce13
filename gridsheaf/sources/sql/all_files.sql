-- The structure of plain and zipped files together; `all_files` also has archives without lines.
lines AS (FROM report_lines UNION ALL BY NAME FROM archive_lines),
{{sources/file_structure}},
all_files AS (
    SELECT *, path LIKE '%.zip' AS is_zip, coalesce(size_bytes, text_bytes) AS file_size
    FROM files FULL JOIN archive_listing USING (path)
)
