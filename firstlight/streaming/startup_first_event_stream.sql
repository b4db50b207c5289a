SELECT l.log_id, l.mid, l.ts, a.log_id AS event_log_id, a.evid, a.ts - l.ts AS wait_ms
FROM timely_launches AS l
LEFT JOIN timely_actions AS a ON a.mid = l.mid AND a.ts BETWEEN l.ts AND l.ts + 600000
QUALIFY row_number() OVER (PARTITION BY l.log_id ORDER BY a.ts, a.log_id) = 1
