-- Every report column, with where and when it was seen.
WITH {{sources/all_files}},
places AS (
    SELECT *, unnest(column_headers) AS column_name, generate_subscripts(column_headers, 1) AS place
    FROM (
        SELECT *, count(*) OVER (PARTITION BY report_type, report_subtype, report_version) AS n
        FROM sections JOIN files USING (path)
        WHERE report_type IS NOT NULL AND report_subtype IS NOT NULL AND report_version IS NOT NULL
    )
)
SELECT report_type, report_subtype, report_version, column_name,
    min(place)::INT AS min_position, max(place)::INT AS max_position,
    count(DISTINCT (path, section_line)) AS n_sections, n_sections = max(n) AS in_all_sections,
    min(publish_datetime) AS first_published, max(publish_datetime) AS last_published
FROM places
GROUP BY report_type, report_subtype, report_version, column_name
