-- Version 2 of the unit output report as raw strings.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT
    raw['SETTLEMENTDATE'] AS SETTLEMENTDATE, raw['RUNNO'] AS RUNNO, raw['DUID'] AS DUID,
    raw['TRADETYPE'] AS TRADETYPE, raw['PERIODID'] AS PERIODID, raw['INITIALMW'] AS INITIALMW,
    raw['TOTALCLEARED'] AS TOTALCLEARED, raw['RAMPDOWNRATE'] AS RAMPDOWNRATE,
    raw['RAMPUPRATE'] AS RAMPUPRATE, raw['LOWERREG'] AS LOWERREG, raw['RAISEREG'] AS RAISEREG,
    raw['LASTCHANGED'] AS LASTCHANGED, raw['AVAILABILITY'] AS AVAILABILITY,
    raw['SEMIDISPATCHCAP'] AS SEMIDISPATCHCAP
FROM named_rows
WHERE report_type = 'TRADING' AND report_subtype = 'UNIT_SOLUTION' AND report_version = 2
