SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
FROM topic_launches
QUALIFY row_number() OVER (
    PARTITION BY log_date, mid ORDER BY batch_start, ts, topic_partition, topic_offset
) = 1
