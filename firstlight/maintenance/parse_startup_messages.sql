SELECT topic_partition, topic_offset, status,
    mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
FROM topic_messages LEFT JOIN topic_launches USING (topic_partition, topic_offset)
