-- Version 3 of the unit output report, with the types of the published data model.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT path, line_no,
    any_value(moment) FILTER (name = 'SETTLEMENTDATE') AS SETTLEMENTDATE,
    any_value(whole) FILTER (name = 'RUNNO') AS RUNNO,
    any_value(text) FILTER (name = 'DUID') AS DUID,
    any_value(whole) FILTER (name = 'TRADETYPE') AS TRADETYPE,
    any_value(whole) FILTER (name = 'PERIODID') AS PERIODID,
    any_value(number) FILTER (name = 'INITIALMW') AS INITIALMW,
    any_value(number) FILTER (name = 'TOTALCLEARED') AS TOTALCLEARED,
    any_value(number) FILTER (name = 'RAMPDOWNRATE') AS RAMPDOWNRATE,
    any_value(number) FILTER (name = 'RAMPUPRATE') AS RAMPUPRATE,
    any_value(number) FILTER (name = 'LOWERREG') AS LOWERREG,
    any_value(number) FILTER (name = 'RAISEREG') AS RAISEREG,
    any_value(moment) FILTER (name = 'LASTCHANGED') AS LASTCHANGED,
    any_value(number) FILTER (name = 'AVAILABILITY') AS AVAILABILITY,
    any_value(whole) FILTER (name = 'SEMIDISPATCHCAP') AS SEMIDISPATCHCAP,
    any_value(text) FILTER (name = 'ENERGY_STORAGE') AS ENERGY_STORAGE
FROM cells
WHERE report_type = 'TRADING' AND report_subtype = 'UNIT_SOLUTION' AND report_version = 3
GROUP BY path, line_no
