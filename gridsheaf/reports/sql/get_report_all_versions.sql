-- All versions of the price report in the archives.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT report_version,
    raw['SETTLEMENTDATE'] AS SETTLEMENTDATE, raw['RUNNO'] AS RUNNO, raw['REGIONID'] AS REGIONID,
    raw['PERIODID'] AS PERIODID, raw['RRP'] AS RRP, raw['EEP'] AS EEP,
    raw['INVALIDFLAG'] AS INVALIDFLAG, raw['LASTCHANGED'] AS LASTCHANGED, raw['ROP'] AS ROP,
    raw['PRICE_STATUS'] AS PRICE_STATUS
FROM named_rows
WHERE report_type = 'TRADING' AND report_subtype = 'PRICE'
