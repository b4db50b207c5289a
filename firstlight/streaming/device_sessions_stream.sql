WITH moments AS (
    SELECT mid, ts, true AS is_launch FROM timely_launches
    UNION ALL
    SELECT mid, ts, false FROM timely_actions
),
pauses AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM moments),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session
    FROM pauses
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) FILTER (is_launch) AS launches, count(*) FILTER (NOT is_launch) AS event_count
FROM numbered
GROUP BY mid, session
