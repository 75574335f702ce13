-- Each owner's offers and rebids per offer day.
WITH {{sources/chunk_structure}},
{{reports/current_reports}},
offers AS (
    SELECT participantid, settlementdate::DATE AS offer_day, duid, versionno > 1 AS is_rebid,
        CASE WHEN is_rebid THEN rebidexplanation END AS reason
    FROM day_offers WHERE participantid IS NOT NULL
)
SELECT participantid, offer_day, count(*) AS n_offers, count(DISTINCT duid) AS n_units,
    count(*) FILTER (is_rebid) AS n_rebids, n_rebids - count(reason) AS n_unexplained,
    first(reason ORDER BY times_given DESC, reason) AS top_reason
FROM (
    SELECT *, count(reason) OVER (PARTITION BY participantid, offer_day, reason) AS times_given
    FROM offers
)
GROUP BY participantid, offer_day
