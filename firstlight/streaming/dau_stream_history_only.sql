SELECT topic_partition, topic_offset, batch_start, log_date, log_hour, mid, ts
FROM topic_launches
QUALIFY batch_start = min(batch_start) OVER (PARTITION BY log_date, mid)
