-- The files whose lines equal those of another, compared in full.
WITH {{sources/all_files}},
contents AS (SELECT path, list(line ORDER BY line_no) AS content FROM lines GROUP BY path)
SELECT path, path LIKE '%.zip' AS is_zip, len(content) AS n_lines,
    count(*) OVER copies AS n_copies, min(path) OVER copies AS first_path
FROM contents
WINDOW copies AS (PARTITION BY content)
QUALIFY n_copies > 1
