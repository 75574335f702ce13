-- The five largest generators of each region and trading day.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/registered_output}},
energy AS (
    SELECT regionid, (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day, duid,
        sum(totalcleared) / 2 AS energy_mwh
    FROM registered_output
    WHERE totalcleared IS NOT NULL AND dispatchtype = 'GENERATOR' AND regionid IS NOT NULL
    GROUP BY ALL
)
SELECT regionid, trading_day,
    row_number() OVER (region_day ORDER BY round(energy_mwh, 3) DESC, duid)::INT AS place,
    duid, energy_mwh, energy_mwh / nullif(sum(energy_mwh) OVER region_day, 0) AS share
FROM energy
WINDOW region_day AS (PARTITION BY regionid, trading_day)
QUALIFY place <= 5
