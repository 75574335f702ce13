-- The current registrations, each ended no later than the next starts.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}}
SELECT duid, start_date AS valid_from, least(end_date, next_start) AS valid_to,
    CASE WHEN next_start IS NULL THEN 'last' WHEN end_date < next_start THEN 'gap'
        WHEN end_date = next_start THEN 'joined' ELSE 'overlap'
    END AS link,
    regionid, stationid, participantid, dispatchtype, transmissionlossfactor
FROM (
    SELECT *, lead(start_date) OVER (PARTITION BY duid ORDER BY start_date) AS next_start
    FROM registrations
)
