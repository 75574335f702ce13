-- The current prices over only those archives that are complete.
WITH complete_files AS (
    WITH lines AS (FROM archive_lines),
    {{sources/file_structure}}
    SELECT path FROM files WHERE complete
),
lines AS (FROM archive_lines SEMI JOIN complete_files USING (path)),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT regionid, settlementdate, rrp, lastchanged, path AS source_path FROM prices
