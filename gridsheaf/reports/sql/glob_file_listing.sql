-- The files that each pattern matches, with the patterns spelled out as regular expressions.
WITH {{sources/all_files}},
counted AS (SELECT path, count(*) AS n FROM data_rows GROUP BY path),
patterns (pattern, regex) AS (VALUES
    ('daily/*', 'daily/[^/]*'),
    ('daily/*.CSV', 'daily/[^/]*\.CSV'),
    ('*/resent/*', '[^/]*/resent/[^/]*'),
    ('*/*_2025040[12]_*.{CSV,zip}', '[^/]*/[^/]*_2025040[12]_[^/]*\.(CSV|zip)'),
    ('re?is*/*', 're[^/]is[^/]*/[^/]*'),
    ('*', '[^/]*')
)
SELECT pattern, path, is_zip, coalesce(n, 0) AS n_rows
FROM all_files LEFT JOIN counted USING (path) JOIN patterns ON regexp_full_match(path, regex)
