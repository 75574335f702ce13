-- Daily regional demand, once all chunks have arrived.
WITH {{sources/chunk_structure}},
{{reports/current_reports}}
SELECT regionid, (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day,
    count(*) AS n_intervals, sum(totaldemand) / 2 AS demand_mwh, max(totaldemand) AS peak_mw,
    first(settlementdate ORDER BY totaldemand DESC, settlementdate) AS peak_interval
FROM summaries WHERE totaldemand IS NOT NULL GROUP BY ALL
