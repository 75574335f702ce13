-- The free text of the rows whose raw TYPEID is one quoted value.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/typed_cells}}
SELECT path, line_no, t.report_subtype, t.raw AS raw_text, t.text AS plain_text
FROM (
    SELECT typeid.path, typeid.line_no, typeid.report_subtype, body.raw, body.text
    FROM cells AS typeid
    LEFT JOIN cells AS body ON body.path = typeid.path AND body.line_no = typeid.line_no
        AND body.name = if(typeid.report_subtype = 'MARKETNOTICETYPE', 'DESCRIPTION', 'REASON')
    WHERE typeid.name = 'TYPEID' AND typeid.raw = '"DESK TOOLS"'
        AND typeid.report_type = 'MARKET_NOTICE' AND typeid.report_version = 1
        AND typeid.report_subtype IN ('MARKETNOTICETYPE', 'MARKETNOTICEDATA')
) AS t
