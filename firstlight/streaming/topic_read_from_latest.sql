WITH messages AS (
    SELECT DISTINCT topic_partition, topic_offset, payload,
        epoch_us(arrived_at) // 86400000000
            > (SELECT min(epoch_us(arrived_at)) // 86400000000 FROM startup_topic) AS is_new
    FROM startup_topic
)
SELECT topic_partition,
    count(*) FILTER (NOT is_new) AS skipped,
    count(*) FILTER (is_new) AS consumed,
    min(topic_offset) FILTER (is_new) AS first_offset,
    max(topic_offset) FILTER (is_new) AS last_offset,
    coalesce(sum(strlen(payload)) FILTER (is_new), 0)::BIGINT AS payload_bytes
FROM messages
GROUP BY ALL
