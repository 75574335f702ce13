-- How often the key of each modelled report repeats in the archives.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/typed_cells}},
row_keys AS (
    SELECT report_type, report_subtype, path, list(text ORDER BY name) AS key,
        count(text) = count(*) AS has_key
    FROM (
        SELECT report_type, report_subtype, path, line_no, column_name AS name
        FROM data_rows JOIN model_columns USING (report_type, report_subtype) WHERE in_key
    ) LEFT JOIN cells USING (report_type, report_subtype, path, line_no, name)
    GROUP BY report_type, report_subtype, path, line_no
),
keys AS (
    SELECT report_type, report_subtype, key, has_key, count(*) AS n, count(DISTINCT path) AS n_files
    FROM row_keys GROUP BY ALL
)
SELECT report_type, report_subtype, sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (NOT has_key), 0)::BIGINT AS n_keyless,
    count(*) FILTER (has_key) AS n_keys, count(*) FILTER (has_key AND n > 1) AS n_repeated_keys,
    count(*) FILTER (has_key AND n_files > 1) AS n_cross_file_keys,
    coalesce(max(n) FILTER (has_key), 0) AS max_copies
FROM keys GROUP BY ALL
