-- The archives that hold version 2 of the day offers.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
counted AS (SELECT path, section_line, count(*) AS n FROM data_rows GROUP BY ALL)
SELECT path, report_type, report_subtype, report_version,
    count(*) AS n_sections, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM sections LEFT JOIN counted USING (path, section_line)
WHERE report_type = 'OFFER' AND report_subtype = 'BIDDAYOFFER' AND report_version = 2
GROUP BY ALL
