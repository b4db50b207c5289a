WITH first_arrivals AS (
    SELECT * FROM launches
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY batch_start, ts, log_id) = 1
)
SELECT log_date, mid, a.log_id AS stream_log_id, f.log_id AS true_log_id,
    a.log_hour AS stream_hour, f.log_hour AS true_hour, a.ts - f.ts AS drift_ms
FROM first_arrivals AS a JOIN first_launches AS f USING (log_date, mid)
WHERE a.log_id <> f.log_id
