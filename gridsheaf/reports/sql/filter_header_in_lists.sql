-- The rows of the archives whose header values lie in five lists.
WITH lines AS (FROM archive_lines),
{{sources/file_structure}}
SELECT path, line_no, report_id, report_to, report_subtype, datarow
FROM data_rows JOIN files USING (path)
WHERE system IN ('GRID.LIVE', 'GRID.STANDBY')
    AND report_id IN (
        'DAY_OFFERS', 'TRADING_RESULTS', 'TRADING_REVISION', 'UNIT_ARCHIVE', 'UNIT_REGISTER')
    AND report_from IN ('OPERATOR', 'SETTLEMENTS')
    AND report_to IN ('OPEN', 'DESK1', 'DESK3')
    AND id2 IN ('', 'REVISED')
