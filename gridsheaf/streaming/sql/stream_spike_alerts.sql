-- The alerts raised, once all chunks have arrived.
WITH {{sources/chunk_structure}},
{{reports/current_reports}}
SELECT DISTINCT regionid, settlementdate, rrp, totaldemand AS demand_mw
FROM price_revisions JOIN summary_revisions USING (regionid, settlementdate)
WHERE rrp >= 300 AND totaldemand IS NOT NULL
