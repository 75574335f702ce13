-- From `data_rows`: all keyed revisions of the main reports, and the current row of each key.
{{reports/typed_cells}},
unit_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'DUID') AS duid,
        any_value(moment) FILTER (name = 'SETTLEMENTDATE') AS settlementdate,
        any_value(number) FILTER (name = 'INITIALMW') AS initialmw,
        any_value(number) FILTER (name = 'TOTALCLEARED') AS totalcleared,
        any_value(number) FILTER (name = 'AVAILABILITY') AS availability,
        any_value(number) FILTER (name = 'RAMPUPRATE') AS rampuprate,
        any_value(number) FILTER (name = 'RAMPDOWNRATE') AS rampdownrate,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'TRADING' AND report_subtype = 'UNIT_SOLUTION'
    GROUP BY path, section_line, line_no
    HAVING duid IS NOT NULL AND settlementdate IS NOT NULL
),
units AS (
    FROM unit_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY duid, settlementdate
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
price_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'REGIONID') AS regionid,
        any_value(moment) FILTER (name = 'SETTLEMENTDATE') AS settlementdate,
        any_value(number) FILTER (name = 'RRP') AS rrp,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'TRADING' AND report_subtype = 'PRICE'
    GROUP BY path, section_line, line_no
    HAVING regionid IS NOT NULL AND settlementdate IS NOT NULL
),
prices AS (
    FROM price_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY regionid, settlementdate
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
summary_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'REGIONID') AS regionid,
        any_value(moment) FILTER (name = 'SETTLEMENTDATE') AS settlementdate,
        any_value(number) FILTER (name = 'TOTALDEMAND') AS totaldemand,
        any_value(number) FILTER (name = 'DISPATCHABLEGENERATION') AS dispatchablegeneration,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'TRADING' AND report_subtype = 'REGIONSUM'
    GROUP BY path, section_line, line_no
    HAVING regionid IS NOT NULL AND settlementdate IS NOT NULL
),
summaries AS (
    FROM summary_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY regionid, settlementdate
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
registration_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'DUID') AS duid,
        any_value(moment) FILTER (name = 'START_DATE') AS start_date,
        any_value(moment) FILTER (name = 'END_DATE') AS end_date,
        any_value(text) FILTER (name = 'REGIONID') AS regionid,
        any_value(text) FILTER (name = 'STATIONID') AS stationid,
        any_value(text) FILTER (name = 'PARTICIPANTID') AS participantid,
        any_value(text) FILTER (name = 'DISPATCHTYPE') AS dispatchtype,
        any_value(number) FILTER (name = 'TRANSMISSIONLOSSFACTOR') AS transmissionlossfactor,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'PARTICIPANT_REGISTRATION' AND report_subtype = 'DUDETAILSUMMARY'
    GROUP BY path, section_line, line_no
    HAVING duid IS NOT NULL AND start_date IS NOT NULL
),
registrations AS (
    FROM registration_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY duid, start_date
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
day_offer_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'DUID') AS duid,
        any_value(moment) FILTER (name = 'SETTLEMENTDATE') AS settlementdate,
        any_value(whole) FILTER (name = 'VERSIONNO') AS versionno,
        any_value(text) FILTER (name = 'PARTICIPANTID') AS participantid,
        any_value(text) FILTER (name = 'REBIDEXPLANATION') AS rebidexplanation,
        map_from_entries(list((name, number)) FILTER (name LIKE 'PRICEBAND%')) AS bands,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'OFFER' AND report_subtype = 'BIDDAYOFFER'
    GROUP BY path, section_line, line_no
    HAVING duid IS NOT NULL AND settlementdate IS NOT NULL AND versionno IS NOT NULL
),
day_offers AS (
    FROM day_offer_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY duid, settlementdate, versionno
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
period_offer_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'DUID') AS duid,
        any_value(moment) FILTER (name = 'SETTLEMENTDATE') AS settlementdate,
        any_value(whole) FILTER (name = 'VERSIONNO') AS versionno,
        any_value(whole) FILTER (name = 'PERIODID') AS periodid,
        map_from_entries(list((name, number)) FILTER (name LIKE 'BANDAVAIL%')) AS bands,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'OFFER' AND report_subtype = 'BIDPEROFFER'
    GROUP BY path, section_line, line_no
    HAVING duid IS NOT NULL AND settlementdate IS NOT NULL AND versionno IS NOT NULL AND periodid IS NOT NULL
),
period_offers AS (
    FROM period_offer_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY duid, settlementdate, versionno, periodid
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
notice_type_revisions AS (
    SELECT path, section_line, line_no,
        any_value(text) FILTER (name = 'TYPEID') AS typeid,
        any_value(text) FILTER (name = 'DESCRIPTION') AS description,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'MARKET_NOTICE' AND report_subtype = 'MARKETNOTICETYPE'
    GROUP BY path, section_line, line_no
    HAVING typeid IS NOT NULL
),
notice_types AS (
    FROM notice_type_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY typeid
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
),
notice_revisions AS (
    SELECT path, section_line, line_no,
        any_value(whole) FILTER (name = 'NOTICEID') AS noticeid,
        any_value(moment) FILTER (name = 'EFFECTIVEDATE') AS effectivedate,
        any_value(text) FILTER (name = 'TYPEID') AS typeid,
        any_value(text) FILTER (name = 'REGIONID') AS regionid,
        any_value(whole) FILTER (name = 'REFERSTO') AS refersto,
        any_value(moment) FILTER (name = 'LASTCHANGED') AS lastchanged
    FROM cells WHERE report_type = 'MARKET_NOTICE' AND report_subtype = 'MARKETNOTICEDATA'
    GROUP BY path, section_line, line_no
    HAVING noticeid IS NOT NULL
),
notices AS (
    FROM notice_revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY noticeid
        ORDER BY lastchanged DESC NULLS LAST, path DESC, section_line DESC, line_no DESC)
)
