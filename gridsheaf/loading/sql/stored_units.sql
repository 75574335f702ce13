-- The stored unit table, with its times as UTC wall-clock times like those read from files.
stored_units AS (
    SELECT duid, timezone('UTC', settlementdate) AS settlementdate,
        initialmw, totalcleared, availability, timezone('UTC', lastchanged) AS lastchanged
    FROM unit_solution_store
)
