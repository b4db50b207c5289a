WITH views AS (
    SELECT pgid,
        coalesce(ts - lag(ts) OVER device > 1800000, true) AS opens,
        CASE WHEN lead(ts) OVER device - ts <= 1800000 THEN lead(ts) OVER device - ts END AS dwell
    FROM actions
    WINDOW device AS (PARTITION BY mid ORDER BY ts, log_id)
)
SELECT pgid,
    count(*) AS page_events,
    count(*) FILTER (opens) AS entries,
    count(*) FILTER (dwell IS NULL) AS exits,
    count(*) FILTER (opens AND dwell IS NULL) AS bounces,
    avg(dwell) AS mean_dwell_ms,
    quantile_disc(dwell, 0.5) AS median_dwell_ms
FROM views
WHERE pgid IS NOT NULL
GROUP BY pgid
