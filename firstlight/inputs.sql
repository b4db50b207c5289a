-- The input tables as most statements need them: usable rows only, dated, parsed and without copies.
WITH
launch_rows AS (
    SELECT *,
        epoch_ms(ts)::DATE AS day,
        strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
        strftime(epoch_ms(ts), '%H') AS log_hour,
        epoch_us(arrived_at) // 1000 AS arrived_ms,
        epoch_us(arrived_at) // 5000000 * 5000 AS batch_start
    FROM startup_logs
    WHERE ts IS NOT NULL AND mid <> ''
),
launches AS (SELECT DISTINCT * FROM launch_rows),
first_launches AS (
    SELECT * FROM launches
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) = 1
),
actions AS (
    SELECT DISTINCT *,
        strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
        epoch_us(arrived_at) > (ts + 3600000) * 1000 AS late
    FROM event_logs
    WHERE ts IS NOT NULL AND mid <> ''
),
timely_launches AS (SELECT * FROM launches WHERE epoch_us(arrived_at) <= (ts + 3600000) * 1000),
timely_actions AS (SELECT * FROM actions WHERE NOT late),
page_jumps AS (SELECT DISTINCT * FROM event_logs WHERE pgid IS NOT NULL AND npgid IS NOT NULL),
json_requests AS (
    SELECT *,
        epoch_us(received_at) // 1000 AS ts,
        strftime(epoch_ms(epoch_us(received_at) // 1000), '%Y-%m-%d') AS log_date,
        try_cast(log_string AS JSON) AS body
    FROM log_requests
    WHERE json_type(try_cast(log_string AS JSON)) = 'OBJECT'
),
request_fields AS (
    SELECT request_id, log_date, ts, client_time, field.key, field.value, field.type
    FROM json_requests, json_each(body) AS field
    QUALIFY row_number() OVER (PARTITION BY request_id, field.key ORDER BY field.id DESC) = 1
),
accepted_requests AS (
    SELECT r.request_id, r.log_date, r.ts, r.client_time,
        max(f.value ->> '$') FILTER (f.key = 'mid') AS mid,
        max(f.value ->> '$') FILTER (f.key = 'type' AND f.type = 'VARCHAR') AS log_type,
        count(*) FILTER (f.key <> 'ts' AND contains(f.key || ' ' || f.value, 'startup')) > 0
            AS mentions_startup
    FROM json_requests AS r LEFT JOIN request_fields AS f USING (request_id)
    GROUP BY ALL
),
topic_bodies AS (
    SELECT DISTINCT topic_partition, topic_offset,
        epoch_us(arrived_at) // 5000000 * 5000 AS batch_start,
        try_cast(payload AS JSON) AS body
    FROM startup_topic
),
topic_messages AS (
    SELECT *,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(body ->> 'mid', '') = '' THEN 'no_mid'
            WHEN NOT regexp_full_match(coalesce(body ->> 'ts', ''), '[0-9]{1,14}') THEN 'bad_ts'
            ELSE 'ok'
        END AS status
    FROM topic_bodies
),
topic_launches AS (
    SELECT topic_partition, topic_offset, batch_start,
        body ->> 'mid' AS mid, body ->> 'uid' AS uid, body ->> 'appid' AS appid,
        body ->> 'area' AS area, body ->> 'os' AS os, body ->> 'ch' AS ch,
        body ->> 'type' AS log_type, body ->> 'vs' AS vs,
        strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour, ts
    FROM (SELECT *, CASE WHEN status = 'ok' THEN (body ->> 'ts')::BIGINT END AS ts FROM topic_messages)
    WHERE status = 'ok'
),
archive_bodies AS (
    SELECT DISTINCT line_text, try_cast(line_text AS JSON) AS body FROM log_archive
),
archive_records AS (
    SELECT line_text, body,
        body ->> 'mid' AS mid, body ->> 'uid' AS uid, body ->> 'appid' AS appid,
        body ->> 'area' AS area, body ->> 'os' AS os, body ->> 'ch' AS ch,
        body ->> 'type' AS log_type, body ->> 'vs' AS vs,
        strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour, ts
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(body ->> 'ts', '[0-9]{1,14}') THEN (body ->> 'ts')::BIGINT END AS ts
        FROM archive_bodies
    )
    WHERE json_type(body) = 'OBJECT' AND (body ->> 'mid') <> '' AND ts IS NOT NULL
)
