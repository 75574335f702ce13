-- The delivery bursts of each feed, once all arrivals are known.
WITH arrivals AS (
    SELECT DISTINCT arrival_id, split_part(path, '/', 1) AS feed, timezone('UTC', arrived_at) AS moment
    FROM file_arrivals WHERE arrived_at IS NOT NULL
),
marked AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY feed ORDER BY moment) AS silence FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 15 MINUTE)
        OVER (PARTITION BY feed ORDER BY moment) AS burst
    FROM marked
)
SELECT feed, min(moment) AS first_arrival, max(moment) AS last_arrival, count(*) AS n_arrivals
FROM numbered GROUP BY feed, burst
