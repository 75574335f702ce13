-- The regional summary, lined up by column name.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT path, line_no,
    raw['SETTLEMENTDATE'] AS SETTLEMENTDATE, raw['RUNNO'] AS RUNNO, raw['REGIONID'] AS REGIONID,
    raw['PERIODID'] AS PERIODID, raw['TOTALDEMAND'] AS TOTALDEMAND,
    raw['ROOFTOPMW'] AS ROOFTOPMW, raw['AVAILABLEGENERATION'] AS AVAILABLEGENERATION,
    raw['DISPATCHABLEGENERATION'] AS DISPATCHABLEGENERATION,
    raw['NETINTERCHANGE'] AS NETINTERCHANGE, raw['LASTCHANGED'] AS LASTCHANGED
FROM named_rows
WHERE report_type = 'TRADING' AND report_subtype = 'REGIONSUM' AND report_version = 4
