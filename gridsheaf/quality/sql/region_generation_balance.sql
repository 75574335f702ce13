-- Each region's published generation beside the sum of its generators.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/registered_output}}
SELECT regionid, settlementdate, dispatchablegeneration AS reported_mw,
    sum(totalcleared) AS units_mw, count(duid) AS n_units,
    count(duid) - count(totalcleared) AS n_unknown, abs(units_mw - reported_mw) < 1.005 AS balanced
FROM summaries
LEFT JOIN (FROM registered_output WHERE dispatchtype = 'GENERATOR') USING (regionid, settlementdate)
GROUP BY regionid, settlementdate, dispatchablegeneration
