-- The prices that the spike model learns from and is held against.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT regionid, settlementdate, rrp FROM prices WHERE rrp IS NOT NULL
