WITH offsets AS (
    SELECT DISTINCT topic_partition, topic_offset, epoch_us(arrived_at) // 1000 AS arrived_ms
    FROM startup_topic
)
SELECT topic_partition,
    topic_offset + 1 AS first_missing,
    lead(topic_offset) OVER ascending - 1 AS last_missing,
    lead(topic_offset) OVER ascending - topic_offset - 1 AS missing,
    arrived_ms AS before_ms,
    lead(arrived_ms) OVER ascending AS after_ms
FROM offsets
WINDOW ascending AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing > 0
