-- The rows of the sections whose type, subtype and version lie in three lists.
WITH lines AS (FROM report_lines),
{{sources/file_structure}}
SELECT path, line_no, report_type, report_subtype, report_version, datarow
FROM data_rows
WHERE report_type IN ('TRADING', 'OFFER', 'AUCTION', 'TRADINGX')
    AND report_subtype IN ('PRICE', 'UNIT_SOLUTION', 'BIDDAYOFFER', 'ROUNDS', 'NOTES')
    AND report_version IN (1, 3)
