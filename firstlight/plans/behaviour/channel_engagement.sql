WITH attributed AS (
    SELECT l.log_id, a.evid, a.ts - l.ts AS since_launch_ms
    FROM actions AS a
    JOIN launches AS l ON l.mid = a.mid AND l.ts BETWEEN a.ts - 86400000 AND a.ts
    QUALIFY row_number() OVER (PARTITION BY a.log_id ORDER BY l.ts DESC, l.log_id DESC) = 1
),
visits AS (
    SELECT log_id, count(*) AS n, bool_or(evid = 'addCart') AS carted, max(since_launch_ms) AS visit_ms
    FROM attributed
    GROUP BY ALL
)
SELECT ch, vs,
    count(*) AS launches,
    count(*) FILTER (n IS NULL) AS bounces,
    count(*) FILTER (carted) AS cart_launches,
    coalesce(sum(n), 0)::BIGINT AS event_count,
    avg(visit_ms) AS mean_visit_ms
FROM launches LEFT JOIN visits USING (log_id)
GROUP BY ALL
