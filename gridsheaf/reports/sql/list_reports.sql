-- The distinct reports, with their files and sections.
WITH {{sources/all_files}}
SELECT report_type, report_subtype, report_version,
    count(DISTINCT path) AS n_files, count(*) AS n_sections
FROM sections
WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
GROUP BY ALL
