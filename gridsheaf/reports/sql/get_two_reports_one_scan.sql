-- Regional demand and prices from the archives, stacked.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT report_subtype,
    raw['SETTLEMENTDATE'] AS SETTLEMENTDATE, raw['REGIONID'] AS REGIONID,
    raw['LASTCHANGED'] AS LASTCHANGED,
    CASE report_subtype WHEN 'REGIONSUM' THEN raw['TOTALDEMAND'] END AS TOTALDEMAND,
    CASE report_subtype WHEN 'PRICE' THEN raw['RRP'] END AS RRP
FROM named_rows
WHERE (report_type = 'TRADING' AND report_subtype = 'REGIONSUM' AND report_version = 4)
    OR (report_type = 'TRADING' AND report_subtype = 'PRICE' AND report_version = 2)
