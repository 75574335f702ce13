-- The successive times of a unit that lie more than half an hour apart.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT duid, lag(settlementdate) OVER (PARTITION BY duid ORDER BY settlementdate) AS gap_after,
    settlementdate AS gap_before, ceil(epoch(gap_before - gap_after) / 1800)::BIGINT - 1 AS n_missing
FROM (SELECT DISTINCT duid, settlementdate FROM unit_revisions)
QUALIFY n_missing > 0
