SELECT mid,
    min(ts) AS first_ts,
    first(ch ORDER BY ts, log_id) AS first_ch,
    max(ts) AS last_ts,
    last(area ORDER BY ts, log_id) AS last_area,
    last(uid ORDER BY ts, log_id) FILTER (uid <> '') AS last_uid,
    last(vs ORDER BY ts, log_id) FILTER (vs <> '') AS last_vs,
    count(*) AS launches,
    count(DISTINCT day) AS active_days
FROM launches
GROUP BY mid
