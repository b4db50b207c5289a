WITH repaired AS (
    SELECT DISTINCT topic_partition, topic_offset, body ->> 'mid' AS mid,
        epoch_us(arrived_at) // 1000 AS ts,
        strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS log_date
    FROM topic_messages JOIN startup_topic USING (topic_partition, topic_offset)
    WHERE status = 'bad_ts'
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, topic_partition, topic_offset)
            AS place
    FROM repaired
    LEFT JOIN (SELECT DISTINCT log_date, mid, true AS recorded FROM topic_launches)
        USING (log_date, mid)
)
SELECT topic_partition, topic_offset,
    if(place = 1 AND recorded IS NULL, 'added', 'known') AS outcome, mid, ts, log_date
FROM ranked
UNION ALL
SELECT topic_partition, topic_offset, 'held', NULL, NULL, NULL
FROM topic_messages
WHERE status IN ('bad_json', 'no_mid')
