-- Each region's unbroken runs of prices of 300 or more.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}},
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY regionid ORDER BY settlementdate) AS run
    FROM (
        SELECT *, lag(settlementdate) OVER (PARTITION BY regionid ORDER BY settlementdate)
            IS DISTINCT FROM settlementdate - INTERVAL 30 MINUTE AS starts
        FROM prices WHERE rrp >= 300
    )
)
SELECT regionid, min(settlementdate) AS first_interval, max(settlementdate) AS last_interval,
    count(*) AS n_intervals, max(rrp) AS peak_rrp,
    first(settlementdate ORDER BY rrp DESC, settlementdate) AS peak_interval,
    sum((rrp - 300) / 2) AS cap_payout
FROM numbered GROUP BY regionid, run
