-- Every snapshot of the unit register in the archives as raw strings.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT
    raw['DUID'] AS DUID, raw['START_DATE'] AS START_DATE, raw['END_DATE'] AS END_DATE,
    raw['DISPATCHTYPE'] AS DISPATCHTYPE, raw['CONNECTIONPOINTID'] AS CONNECTIONPOINTID,
    raw['REGIONID'] AS REGIONID, raw['STATIONID'] AS STATIONID,
    raw['PARTICIPANTID'] AS PARTICIPANTID, raw['LASTCHANGED'] AS LASTCHANGED,
    raw['TRANSMISSIONLOSSFACTOR'] AS TRANSMISSIONLOSSFACTOR, raw['STARTTYPE'] AS STARTTYPE,
    raw['DISTRIBUTIONLOSSFACTOR'] AS DISTRIBUTIONLOSSFACTOR,
    raw['MINIMUM_ENERGY_PRICE'] AS MINIMUM_ENERGY_PRICE,
    raw['MAXIMUM_ENERGY_PRICE'] AS MAXIMUM_ENERGY_PRICE, raw['SCHEDULE_TYPE'] AS SCHEDULE_TYPE,
    raw['MIN_RAMP_RATE_UP'] AS MIN_RAMP_RATE_UP,
    raw['MIN_RAMP_RATE_DOWN'] AS MIN_RAMP_RATE_DOWN,
    raw['MAX_RAMP_RATE_UP'] AS MAX_RAMP_RATE_UP,
    raw['MAX_RAMP_RATE_DOWN'] AS MAX_RAMP_RATE_DOWN, raw['IS_AGGREGATED'] AS IS_AGGREGATED
FROM named_rows
WHERE report_type = 'PARTICIPANT_REGISTRATION' AND report_subtype = 'DUDETAILSUMMARY'
    AND report_version = 4
