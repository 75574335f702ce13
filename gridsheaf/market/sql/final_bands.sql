-- The final offers' bands with a volume, and those of them with a price and a region.
final_bands AS (
    SELECT duid, settlementdate AS offer_day, periodid::INT AS periodid, band::INT AS band,
        settlementdate + to_minutes(30 * periodid) AS interval_end, versionno,
        d.bands['PRICEBAND' || band] AS price, p.bands['BANDAVAIL' || band] AS mw
    FROM (
        FROM day_offers QUALIFY versionno = max(versionno) OVER (PARTITION BY duid, settlementdate)
    ) AS d
    JOIN (
        SELECT *, unnest(range(1, 11)) AS band FROM period_offers WHERE periodid BETWEEN 1 AND 48
    ) AS p USING (duid, settlementdate, versionno)
    WHERE mw > 0
),
regional_bands AS (
    FROM (
        SELECT b.*, regionid
        FROM final_bands AS b
        JOIN registrations AS r ON r.duid = b.duid
            AND start_date < interval_end AND interval_end <= coalesce(end_date, 'infinity')
        QUALIFY start_date = max(start_date) OVER (PARTITION BY b.duid, interval_end)
    )
    WHERE regionid IS NOT NULL AND price IS NOT NULL
)
