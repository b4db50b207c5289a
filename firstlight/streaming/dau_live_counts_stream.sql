WITH first_arrivals AS (
    SELECT * FROM launches
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY batch_start, ts, log_id) = 1
)
SELECT log_date, log_hour, area, count(*) AS devices FROM first_arrivals GROUP BY ALL
