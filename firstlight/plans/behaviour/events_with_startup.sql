SELECT a.log_id, a.mid, a.evid, a.ts, l.log_id AS startup_log_id, l.ch, l.vs,
    a.ts - l.ts AS since_launch_ms
FROM actions AS a
LEFT JOIN launches AS l ON l.mid = a.mid AND l.ts BETWEEN a.ts - 86400000 AND a.ts
QUALIFY row_number() OVER (PARTITION BY a.log_id ORDER BY l.ts DESC, l.log_id DESC) = 1
