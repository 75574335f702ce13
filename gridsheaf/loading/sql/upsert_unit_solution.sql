-- The stored table after merging in the current unit rows.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
{{loading/stored_units}},
winners AS (
    SELECT duid, settlementdate, u.initialmw, u.totalcleared, u.availability, u.lastchanged,
        if(s.duid IS NULL, 'inserted', 'updated') AS action
    FROM units AS u LEFT JOIN stored_units AS s USING (duid, settlementdate)
    WHERE s.duid IS NULL OR u.lastchanged > coalesce(s.lastchanged, '-infinity')
)
FROM winners
UNION ALL
SELECT *, 'kept' FROM stored_units ANTI JOIN winners USING (duid, settlementdate)
