WITH moments AS (
    SELECT mid, ts AS last_ts, ts + 604800000 AS dormant_at,
        lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS returned_ts
    FROM (SELECT DISTINCT mid, ts FROM launches)
)
SELECT * FROM moments
WHERE dormant_at < (SELECT max(ts) FROM launches) AND (returned_ts IS NULL OR returned_ts > dormant_at)
