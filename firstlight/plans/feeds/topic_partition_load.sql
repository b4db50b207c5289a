WITH messages AS (
    SELECT *, strftime(epoch_ms(epoch_us(arrived_at) // 1000), '%Y-%m-%d') AS arrival_date,
        count(*) OVER (PARTITION BY topic_partition, epoch_us(arrived_at) // 5000000) AS in_batch
    FROM (SELECT DISTINCT * FROM startup_topic)
)
SELECT arrival_date, topic_partition,
    count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    max(in_batch) AS peak_batch_messages,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
FROM messages
GROUP BY arrival_date, topic_partition
