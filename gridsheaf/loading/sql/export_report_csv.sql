-- The market notices as plain text.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT
    any_value(text) FILTER (name = 'NOTICEID') AS NOTICEID,
    any_value(text) FILTER (name = 'EFFECTIVEDATE') AS EFFECTIVEDATE,
    any_value(text) FILTER (name = 'TYPEID') AS TYPEID,
    any_value(text) FILTER (name = 'REGIONID') AS REGIONID,
    any_value(text) FILTER (name = 'LASTCHANGED') AS LASTCHANGED,
    any_value(text) FILTER (name = 'REASON') AS REASON,
    any_value(text) FILTER (name = 'REFERSTO') AS REFERSTO
FROM data_rows LEFT JOIN (SELECT path, line_no, name, text FROM cells) USING (path, line_no)
WHERE report_type = 'MARKET_NOTICE' AND report_subtype = 'MARKETNOTICEDATA' AND report_version = 1
GROUP BY path, line_no
