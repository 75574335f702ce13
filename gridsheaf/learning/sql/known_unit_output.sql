-- The output that duration curves and daily profiles are made from.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT duid, settlementdate, totalcleared FROM units WHERE totalcleared IS NOT NULL
