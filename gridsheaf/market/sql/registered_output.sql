-- The current unit rows with the registration in force.
registered_output AS (
    SELECT u.duid, settlementdate, totalcleared,
        start_date, regionid, stationid, participantid, dispatchtype, transmissionlossfactor
    FROM units AS u
    LEFT JOIN registrations AS r ON r.duid = u.duid
        AND start_date < settlementdate AND settlementdate <= coalesce(end_date, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY u.duid, settlementdate ORDER BY start_date DESC) = 1
)
