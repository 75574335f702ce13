-- The half-hourly changes of output that exceed the ramp rate.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT u.duid, u.settlementdate, if(u.totalcleared > p.totalcleared, 'up', 'down') AS direction,
    p.totalcleared AS previous_mw, u.totalcleared AS current_mw,
    if(direction = 'up', u.rampuprate, u.rampdownrate) / 2 AS limit_mw
FROM units AS u
JOIN units AS p ON p.duid = u.duid AND p.settlementdate = u.settlementdate - INTERVAL 30 MINUTE
WHERE current_mw <> previous_mw AND abs(current_mw - previous_mw) - limit_mw > 0.001
