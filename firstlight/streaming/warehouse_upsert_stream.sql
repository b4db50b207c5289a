WITH sent AS (
    SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
    FROM topic_launches
    QUALIFY row_number() OVER (
        PARTITION BY log_date, mid ORDER BY batch_start, ts, topic_partition, topic_offset
    ) = 1
),
kept AS (
    SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
    FROM dau_history ANTI JOIN sent USING (log_date, mid)
    QUALIFY row_number() OVER (
        PARTITION BY log_date, mid
        ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST,
            ch NULLS FIRST, log_type NULLS FIRST, vs NULLS FIRST, log_hour
    ) = 1
)
SELECT mid AS "MID", uid AS "UID", appid AS "APPID", area AS "AREA", os AS "OS", ch AS "CH",
    log_type AS "TYPE", vs AS "VS", log_date AS "LOGDATE", log_hour AS "LOGHOUR", ts AS "TS"
FROM (FROM sent UNION ALL FROM kept)
