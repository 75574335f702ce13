-- The volume offered at and up to each price, per region and interval.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/final_bands}}
SELECT *, sum(mw) OVER (PARTITION BY regionid, interval_end ORDER BY price) AS cumulative_mw
FROM (
    SELECT regionid, interval_end, price, sum(mw) AS mw, count(DISTINCT duid) AS n_units
    FROM regional_bands GROUP BY ALL
)
