WITH candidates AS (
    SELECT *, false AS incoming FROM dau_history
    UNION ALL
    SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts, true
    FROM first_launches
)
SELECT * EXCLUDE (incoming),
    CASE
        WHEN NOT incoming THEN 'kept'
        WHEN count(*) OVER pair = 1 THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM candidates
WINDOW pair AS (PARTITION BY log_date, mid)
QUALIFY row_number() OVER (
    pair ORDER BY ts, incoming, uid NULLS FIRST, appid NULLS FIRST, area NULLS FIRST,
    os NULLS FIRST, ch NULLS FIRST, log_type NULLS FIRST, vs NULLS FIRST, log_hour
) = 1
