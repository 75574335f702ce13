-- Per report: the files and rows of complete files, and of the others.
WITH {{sources/all_files}},
counted AS (SELECT path, section_line, count(*) AS n FROM data_rows GROUP BY ALL)
SELECT report_type, report_subtype, report_version,
    count(DISTINCT path) FILTER (complete) AS n_files_loaded,
    count(DISTINCT path) FILTER (NOT complete) AS n_files_held,
    coalesce(sum(n) FILTER (complete), 0)::BIGINT AS n_rows_loaded,
    coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_rows_held
FROM sections JOIN files USING (path) LEFT JOIN counted USING (path, section_line)
WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
GROUP BY ALL
