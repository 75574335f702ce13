-- Stored live chunks that are for desk 1, lack their last id or carry rooftop figures.
SELECT chunk_id, original_filename, system, report_to, id3, report_subtype, len(data) AS n_rows
FROM report_chunks
WHERE (report_to LIKE 'DESK1%' OR id3 IS NULL OR list_contains(column_headers, 'ROOFTOPMW'))
    AND system IS NOT NULL AND system <> 'GRID.STANDBY'
    AND len(data) >= 1
