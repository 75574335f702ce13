-- Version 2 of the day offers in the stored chunks as raw strings.
WITH {{sources/chunk_structure}},
{{reports/typed_cells}}
SELECT
    raw['SETTLEMENTDATE'] AS SETTLEMENTDATE, raw['DUID'] AS DUID, raw['VERSIONNO'] AS VERSIONNO,
    raw['OFFERDATE'] AS OFFERDATE, raw['PARTICIPANTID'] AS PARTICIPANTID,
    raw['REBIDEXPLANATION'] AS REBIDEXPLANATION, raw['PRICEBAND1'] AS PRICEBAND1,
    raw['PRICEBAND2'] AS PRICEBAND2, raw['PRICEBAND3'] AS PRICEBAND3,
    raw['PRICEBAND4'] AS PRICEBAND4, raw['PRICEBAND5'] AS PRICEBAND5,
    raw['PRICEBAND6'] AS PRICEBAND6, raw['PRICEBAND7'] AS PRICEBAND7,
    raw['PRICEBAND8'] AS PRICEBAND8, raw['PRICEBAND9'] AS PRICEBAND9,
    raw['PRICEBAND10'] AS PRICEBAND10, raw['LASTCHANGED'] AS LASTCHANGED,
    raw['ENTRYTYPE'] AS ENTRYTYPE
FROM named_rows
WHERE report_type = 'OFFER' AND report_subtype = 'BIDDAYOFFER' AND report_version = 2
