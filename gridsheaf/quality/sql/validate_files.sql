-- What the lines of each plain file are, and whether the file is sound.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
counted AS (
    SELECT path,
        count(*) FILTER (kind = 'I') AS n_sections,
        count(*) FILTER (kind = 'I' AND NOT coalesce(regexp_full_match(fields[4], '\d{1,9}'), false))
            AS n_bad_versions,
        count(datarow) AS n_data_rows,
        count(*) FILTER (mislabelled) AS n_mislabelled,
        count(*) FILTER (kind = 'D' AND datarow IS NULL) AS n_orphans,
        count(*) FILTER (kind IS NULL AND (footer_line IS NULL OR line_no < footer_line)) AS n_skipped,
        count(*) FILTER (line_no > footer_line) AS n_after_footer
    FROM lines JOIN files USING (path)
    LEFT JOIN body USING (path, line_no) LEFT JOIN data_rows USING (path, line_no)
    GROUP BY path
)
SELECT path, n_lines, header_line IS NOT NULL AS has_header, footer_line IS NOT NULL AS has_footer,
    has_header AND publish_datetime IS NULL AS bad_publish_time, declared_lines,
    counted.* EXCLUDE (path),
    complete AND NOT bad_publish_time
        AND greatest(n_bad_versions, n_mislabelled, n_orphans, n_skipped, n_after_footer) = 0 AS ok
FROM files JOIN counted USING (path)
