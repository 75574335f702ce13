-- Each notice with the root of its thread, found by walking down from the roots.
WITH lines AS (FROM report_lines),
{{sources/file_structure}},
{{reports/current_reports}},
updates AS (
    SELECT noticeid, refersto FROM notices
    WHERE refersto < noticeid AND refersto IN (SELECT noticeid FROM notices)
),
threads AS (
    WITH RECURSIVE walked (noticeid, root_id, depth) AS (
        SELECT noticeid, noticeid, 0 FROM notices ANTI JOIN updates USING (noticeid)
        UNION ALL
        SELECT u.noticeid, root_id, depth + 1
        FROM walked JOIN updates AS u ON u.refersto = walked.noticeid
    )
    FROM walked
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads
