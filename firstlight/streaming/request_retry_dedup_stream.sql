WITH requests AS (
    SELECT *,
        epoch_us(received_at) // 1000 AS ts,
        strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS log_date,
        CASE WHEN client_time IS NULL OR log_string IS NULL THEN request_id END AS alone
    FROM log_requests
)
SELECT request_id, log_date, ts, count(*) OVER upload AS copies
FROM requests
WINDOW upload AS (PARTITION BY log_date, client_time, log_string, alone)
QUALIFY row_number() OVER (upload ORDER BY received_at, request_id) = 1
