-- The seconds between publication and first arrival, per feed and day.
WITH {{sources/all_files}},
lags AS (
    SELECT report_id, publish_datetime::DATE AS publish_day,
        (min(epoch_us(arrived_at)) - epoch_us(publish_datetime)) / 1e6 AS lag_s
    FROM files LEFT JOIN file_arrivals USING (path)
    WHERE report_id IS NOT NULL AND publish_datetime IS NOT NULL
    GROUP BY path, report_id, publish_datetime
)
SELECT report_id, publish_day, count(*) AS n_files, count(*) - count(lag_s) AS n_unannounced,
    count(*) FILTER (lag_s > 3600) AS n_late, median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s
FROM lags GROUP BY ALL
