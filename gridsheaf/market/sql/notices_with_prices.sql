-- Each notice with its type and the next two hours of prices in its region.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT noticeid, effectivedate, typeid, n.regionid, description AS type_description,
    count(rrp) AS n_prices, max(rrp) AS max_rrp
FROM notices AS n
LEFT JOIN notice_types USING (typeid)
LEFT JOIN prices AS p ON p.regionid = n.regionid
    AND settlementdate > effectivedate AND settlementdate <= effectivedate + INTERVAL 2 HOUR
GROUP BY ALL
