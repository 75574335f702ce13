-- The current unit rows, typed.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT duid, settlementdate, (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day,
    initialmw, totalcleared, availability, lastchanged, path AS source_path
FROM units
