-- From `lines`: the records, files, sections and data rows that the file format defines.
records AS (
    SELECT *, line[1] AS kind,
        regexp_extract_all(rtrim(line, ',') || ',', '((?:[^,"]|"[^"]*")*),', 1) AS fields,
        row_number() OVER (PARTITION BY path ORDER BY line_no) AS record_no
    FROM lines
    WHERE line[1:2] IN ('C,', 'I,', 'D,')
        AND (length(line) - length(replace(line, '"', ''))) % 2 = 0
),
footers AS (
    FROM records WHERE kind = 'C' AND record_no > 1
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) = 1
),
files AS (
    SELECT sized.*, h.fields[2] AS system, h.fields[3] AS report_id, h.fields[4] AS report_from,
        h.fields[5] AS report_to,
        CASE WHEN regexp_full_match(h.fields[6] || ' ' || h.fields[7], '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(h.fields[6] || ' ' || h.fields[7], '%Y/%m/%d %H:%M:%S')
        END AS publish_datetime,
        h.fields[8] AS id1, h.fields[9] AS id2, h.fields[10] AS id3,
        h.line_no AS header_line, f.line_no AS footer_line,
        CASE WHEN regexp_full_match(f.fields[3], '\d{1,18}') THEN f.fields[3]::BIGINT END AS declared_lines,
        coalesce(header_line IS NOT NULL AND declared_lines = n_lines, false) AS complete
    FROM (
        SELECT path, count(*) AS n_lines, sum(strlen(line) + 2)::BIGINT AS text_bytes
        FROM lines GROUP BY path
    ) AS sized
    LEFT JOIN (FROM records WHERE kind = 'C' AND record_no = 1) AS h USING (path)
    LEFT JOIN footers AS f USING (path)
),
body AS (
    SELECT records.*,
        max(line_no) FILTER (kind = 'I') OVER (PARTITION BY path ORDER BY line_no) AS section_line
    FROM records JOIN files USING (path)
    WHERE footer_line IS NULL OR line_no < footer_line
),
sections AS (
    SELECT path, section_line, fields[2] AS report_type, fields[3] AS report_subtype,
        CASE WHEN regexp_full_match(fields[4], '\d{1,9}') THEN fields[4]::INT END AS report_version,
        fields[5:] AS column_headers, fields[2:4] AS section_label
    FROM body WHERE kind = 'I'
),
data_rows AS (
    SELECT sections.*, line_no, fields[5:] AS datarow, fields[2:4] <> section_label AS mislabelled
    FROM body JOIN sections USING (path, section_line)
    WHERE kind = 'D'
)
