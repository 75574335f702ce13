-- The price revisions that differ from the one before.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}},
changes AS (
    SELECT *, lag(rrp) OVER w AS old_rrp FROM price_revisions
    WINDOW w AS (PARTITION BY regionid, settlementdate ORDER BY lastchanged NULLS FIRST, path, line_no)
    QUALIFY row_number() OVER w > 1 AND old_rrp IS DISTINCT FROM rrp
)
SELECT regionid, settlementdate, row_number() OVER w::INT AS change_no,
    old_rrp, rrp AS new_rrp, lastchanged, path
FROM changes
WINDOW w AS (PARTITION BY regionid, settlementdate ORDER BY lastchanged NULLS FIRST, path, line_no)
