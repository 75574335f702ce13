-- Whether each archive opens, has its entry and holds a complete file.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}}
SELECT path,
    CASE WHEN n_entries IS NULL THEN 'unreadable' WHEN NOT has_entry THEN 'no_entry'
        WHEN files.n_lines IS NULL THEN 'empty' WHEN NOT complete THEN 'incomplete' ELSE 'ok'
    END AS status,
    n_entries::INT AS n_entries, coalesce(files.n_lines, 0) AS n_lines, declared_lines
FROM archive_listing LEFT JOIN files USING (path)
