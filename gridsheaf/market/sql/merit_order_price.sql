-- The lowest offer price at which supply reaches demand.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/final_bands}},
stacks AS (
    SELECT regionid, interval_end AS settlementdate, duid, price, mw,
        sum(mw) OVER (PARTITION BY regionid, interval_end ORDER BY price) AS supply
    FROM regional_bands
)
SELECT regionid, settlementdate, totaldemand AS demand_mw, coalesce(sum(mw), 0) AS offered_mw,
    min(price) FILTER (supply >= totaldemand) AS marginal_price,
    first(duid ORDER BY price, duid) FILTER (supply >= totaldemand) AS marginal_duid, rrp
FROM summaries
LEFT JOIN prices USING (regionid, settlementdate) LEFT JOIN stacks USING (regionid, settlementdate)
WHERE totaldemand IS NOT NULL
GROUP BY ALL
