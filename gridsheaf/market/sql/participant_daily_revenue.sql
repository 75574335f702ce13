-- Each owner's spot revenue per trading day.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{market/registered_output}}
SELECT participantid, (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day,
    count(*) AS n_intervals, count(*) - count(rrp) AS n_unpriced,
    sum(totalcleared / 2 * rrp * coalesce(transmissionlossfactor, 1)
        * CASE dispatchtype WHEN 'LOAD' THEN -1 ELSE 1 END) AS revenue
FROM registered_output LEFT JOIN prices USING (regionid, settlementdate)
WHERE totalcleared IS NOT NULL AND participantid IS NOT NULL
GROUP BY ALL
