-- The stored table after replacing the trading days that the final archive covers.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{loading/stored_units}},
archived AS (
    SELECT duid, settlementdate, initialmw, totalcleared, availability, lastchanged,
        (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day, 'archive' AS origin
    FROM unit_revisions JOIN files USING (path)
    WHERE report_id = 'UNIT_ARCHIVE'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY duid, settlementdate
        ORDER BY lastchanged DESC NULLS LAST, path DESC, line_no DESC)
)
FROM archived
UNION ALL
FROM (SELECT *, (settlementdate - INTERVAL 30 MINUTE)::DATE AS trading_day, 'store' FROM stored_units)
ANTI JOIN archived USING (trading_day)
