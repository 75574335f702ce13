-- The demand that forecasts learn from and are held against.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT regionid, settlementdate, totaldemand FROM summaries WHERE totaldemand IS NOT NULL
