-- The units that each unit reaches through shared stations and owners.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
links AS (
    SELECT DISTINCT a.duid, b.duid AS other
    FROM registrations AS a JOIN registrations AS b
        ON a.stationid = b.stationid OR a.participantid = b.participantid
),
members AS (
    WITH RECURSIVE reached (duid, other) AS (
        SELECT duid, duid FROM registrations
        UNION
        SELECT reached.duid, links.other FROM reached JOIN links ON links.duid = reached.other
    )
    SELECT duid, min(other) AS group_id, count(*) AS n_units FROM reached GROUP BY duid
),
owners AS (
    SELECT group_id, count(DISTINCT participantid) AS n_participants
    FROM members JOIN registrations USING (duid) GROUP BY group_id
)
FROM members JOIN owners USING (group_id)
