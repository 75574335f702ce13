-- The final offers, one row per unit, interval and band.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/final_bands}}
FROM final_bands
