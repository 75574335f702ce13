-- How the archive and the daily feed agree, per unit and trading day.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
per_feed AS (
    FROM unit_revisions JOIN files USING (path)
    WHERE report_id IN ('UNIT_ARCHIVE', 'UNIT_DAILY')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_id, duid, settlementdate
        ORDER BY lastchanged DESC NULLS LAST, path DESC, line_no DESC)
),
intervals AS (
    SELECT duid, settlementdate, list(report_id) AS feeds, list(totalcleared) AS mw
    FROM per_feed GROUP BY ALL
)
SELECT duid, (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day,
    count(*) FILTER (len(feeds) = 2 AND mw[1] IS NOT DISTINCT FROM mw[2]) AS n_same,
    count(*) FILTER (len(feeds) = 2 AND mw[1] IS DISTINCT FROM mw[2]) AS n_different,
    count(*) FILTER (feeds = ['UNIT_ARCHIVE']) AS n_archive_only,
    count(*) FILTER (feeds = ['UNIT_DAILY']) AS n_daily_only
FROM intervals GROUP BY ALL
