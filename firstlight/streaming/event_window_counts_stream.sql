SELECT ts // 600000 * 600000 AS window_start, evid,
    count(*) FILTER (NOT late) AS event_count,
    count(DISTINCT mid) FILTER (NOT late) AS devices,
    count(*) FILTER (late) AS late_events
FROM actions
GROUP BY ALL
