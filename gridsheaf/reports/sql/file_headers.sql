-- Every file with its size and header values.
WITH {{sources/all_files}}
SELECT path, is_zip, file_size AS size_bytes,
    system, report_id, report_from, report_to, publish_datetime, id1, id2, id3
FROM all_files
