-- Like all_files, for the plain and zipped files of the bulk download.
lines AS (FROM bulk_lines UNION ALL BY NAME FROM bulk_archive_lines),
{{sources/file_structure}},
all_files AS (
    SELECT *, path LIKE '%.zip' AS is_zip, coalesce(size_bytes, text_bytes) AS file_size
    FROM files FULL JOIN bulk_archive_listing USING (path)
)
