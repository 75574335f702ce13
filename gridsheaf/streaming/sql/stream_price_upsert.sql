-- The current prices, once all archives have arrived.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT regionid, settlementdate, rrp, lastchanged, path AS source_path FROM prices
