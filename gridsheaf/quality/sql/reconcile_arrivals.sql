-- The paths that were not announced exactly once, or were announced but never landed.
WITH landed AS (SELECT path, true AS has_landed FROM (
    SELECT path FROM report_lines UNION SELECT path FROM report_zips
)),
announced AS (
    SELECT path, count(DISTINCT arrival_id) AS n, min(arrived_at) AS first_arrival
    FROM file_arrivals GROUP BY path
)
SELECT path,
    CASE WHEN has_landed IS NULL THEN 'not_landed' WHEN n IS NULL THEN 'unannounced'
        WHEN n > 1 THEN 'announced_again' END AS finding,
    coalesce(n, 0) AS n_notices, first_arrival
FROM landed FULL JOIN announced USING (path)
WHERE finding IS NOT NULL
