-- Each price with the count and sum of its region's prices over the last 168 hours.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT p.regionid, p.settlementdate, p.rrp, count(w.rrp) AS n_prices, sum(w.rrp) AS cumulative_rrp
FROM prices AS p
JOIN prices AS w ON w.regionid = p.regionid
    AND w.settlementdate > p.settlementdate - INTERVAL 168 HOUR
    AND w.settlementdate <= p.settlementdate
GROUP BY ALL
