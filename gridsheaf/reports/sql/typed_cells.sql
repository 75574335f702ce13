-- From `data_rows`: each row's raw values by name, and every cell typed in all four ways.
raw_cells AS (
    SELECT path, section_line, line_no, report_type, report_subtype, report_version, name,
        datarow[len(column_headers) + 1 - list_position(list_reverse(column_headers), name)] AS raw
    FROM (SELECT *, unnest(list_distinct(column_headers)) AS name FROM data_rows)
),
named_rows AS (
    SELECT *, map_from_entries([
        (name, datarow[len(column_headers) + 1 - list_position(list_reverse(column_headers), name)])
        FOR name IN list_distinct(column_headers)
    ]) AS raw
    FROM data_rows
),
cells AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN text::DOUBLE END AS number,
        CASE WHEN regexp_full_match(text, '-?\d{1,18}') THEN text::BIGINT END AS whole,
        CASE WHEN regexp_full_match(text, '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(text, '%Y/%m/%d %H:%M:%S')
        END AS moment
    FROM (
        SELECT *, nullif(
            CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''
        ) AS text
        FROM raw_cells
    )
)
