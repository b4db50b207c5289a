SELECT *, 'stored' AS origin FROM dau_history
UNION ALL
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts, 'stream'
FROM topic_launches ANTI JOIN dau_history USING (log_date, mid)
QUALIFY row_number() OVER (
    PARTITION BY log_date, mid ORDER BY batch_start, ts, topic_partition, topic_offset
) = 1
