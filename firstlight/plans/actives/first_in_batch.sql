SELECT batch_start, log_date, mid, log_id, uid, ts,
    count(*) OVER (PARTITION BY batch_start, log_date, mid) - 1 AS dropped
FROM launch_rows
QUALIFY row_number() OVER (PARTITION BY batch_start, log_date, mid ORDER BY ts, log_id) = 1
