-- Every faulty line, with the first reason that applies.
WITH lines AS (FROM report_lines),
{{sources/file_structure}}
SELECT path, line_no,
    CASE WHEN line_no > footer_line THEN 'after_footer'
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN line[1:2] NOT IN ('C,', 'I,', 'D,') THEN 'unknown_kind'
        WHEN kind IS NULL THEN 'open_quote'
        WHEN kind = 'D' AND datarow IS NULL THEN 'orphan'
        WHEN mislabelled THEN 'mislabelled'
        WHEN len(datarow) > len(column_headers) THEN 'too_long'
    END AS reason,
    lines.line
FROM lines JOIN files USING (path)
LEFT JOIN (SELECT path, line_no, kind FROM records) USING (path, line_no)
LEFT JOIN data_rows USING (path, line_no)
WHERE reason IS NOT NULL
