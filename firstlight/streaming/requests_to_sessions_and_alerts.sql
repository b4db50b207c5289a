WITH messages AS (
    SELECT r.request_id, r.mid, r.ts, r.mentions_startup AS is_launch,
        max(f.value ->> '$') FILTER (f.key = 'evid' AND NOT r.mentions_startup) AS evid,
        max(f.value ->> '$') FILTER (f.key = 'uid') AS uid
    FROM accepted_requests AS r JOIN request_fields AS f USING (request_id)
    WHERE r.mid <> ''
    GROUP BY ALL
),
pauses AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM messages),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session
    FROM pauses
),
windowed AS (
    SELECT *, (ts // 60000 - minutes_back) * 60000 AS window_start
    FROM messages, range(5) AS windows(minutes_back)
)
SELECT 'session' AS kind, mid, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) FILTER (is_launch) AS launches, count(*) FILTER (NOT is_launch) AS event_count
FROM numbered
GROUP BY mid, session
UNION ALL
SELECT 'alert', mid, window_start, window_start + 300000,
    count(*) FILTER (is_launch), count(*) FILTER (NOT is_launch)
FROM windowed
GROUP BY mid, window_start
HAVING count(DISTINCT nullif(uid, '')) FILTER (evid = 'coupon') >= 3
    AND count(*) FILTER (evid = 'clickItem') = 0
