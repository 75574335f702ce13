-- Each unit's unbroken runs of zero availability.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY duid ORDER BY settlementdate) AS run
    FROM (
        SELECT *, lag(settlementdate) OVER (PARTITION BY duid ORDER BY settlementdate)
            IS DISTINCT FROM settlementdate - INTERVAL 30 MINUTE AS starts
        FROM units WHERE availability = 0
    )
),
spells AS (
    SELECT duid, min(settlementdate) AS first_interval, max(settlementdate) AS last_interval,
        count(*) AS n_intervals
    FROM numbered GROUP BY duid, run
)
SELECT spells.*, totalcleared AS mw_before
FROM spells
LEFT JOIN units ON units.duid = spells.duid AND settlementdate = first_interval - INTERVAL 30 MINUTE
