WITH arrivals AS (
    SELECT *, strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS arrival_date
    FROM startup_logs
)
SELECT arrival_date,
    count(*) AS total_rows,
    count(DISTINCT log_id) AS messages,
    count(DISTINCT log_id) FILTER (coalesce(mid, '') = '') AS no_mid,
    count(DISTINCT log_id) FILTER (ts IS NULL) AS no_ts,
    count(DISTINCT log_id) FILTER (mid <> '' AND ts IS NOT NULL) AS valid,
    count(DISTINCT log_id) FILTER (log_type IS DISTINCT FROM 'startup') AS wrong_type,
    count(DISTINCT log_id) FILTER (coalesce(uid, '') = '') AS logged_out,
    count(DISTINCT log_id) FILTER (epoch_ms(ts)::DATE < arrival_date::DATE) AS earlier_day
FROM arrivals
GROUP BY ALL
