WITH judged AS (SELECT *, epoch_ms(arrived_ms)::DATE - day > 1 AS too_late FROM launches)
SELECT log_date,
    count(DISTINCT mid) FILTER (NOT too_late) AS devices,
    count(*) FILTER (too_late) AS late_rows,
    count(DISTINCT mid) - count(DISTINCT mid) FILTER (NOT too_late) AS lost_devices
FROM judged
GROUP BY ALL
