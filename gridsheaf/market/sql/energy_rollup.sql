-- Monthly generation at four levels of detail.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/registered_output}}
SELECT date_trunc('month', settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_month,
    depth::INT AS level,
    if(depth >= 1, coalesce(g.regionid, 'UNKNOWN'), 'ALL') AS regionid,
    if(depth >= 2, coalesce(g.participantid, 'UNKNOWN'), 'ALL') AS participantid,
    if(depth >= 3, coalesce(g.stationid, 'UNKNOWN'), 'ALL') AS stationid,
    sum(totalcleared) / 2 AS energy_mwh, count(DISTINCT duid) AS n_units
FROM (SELECT *, unnest(range(4)) AS depth FROM registered_output) AS g
WHERE totalcleared IS NOT NULL AND dispatchtype = 'GENERATOR'
GROUP BY ALL
