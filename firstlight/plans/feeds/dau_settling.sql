SELECT log_date,
    count(DISTINCT mid) AS devices,
    count(DISTINCT mid) FILTER (delay <= 0) AS known_at_midnight,
    count(DISTINCT mid) FILTER (delay <= 3600000) AS known_after_1h,
    count(DISTINCT mid) FILTER (delay <= 6 * 3600000) AS known_after_6h,
    count(DISTINCT mid) FILTER (delay <= 86400000) AS known_after_1d,
    count(DISTINCT mid) FILTER (delay <= 3 * 86400000) AS known_after_3d,
    greatest(max(delay), 0) AS settled_after_ms
FROM (
    SELECT *, min(arrived_ms) OVER (PARTITION BY day, mid) - epoch_ms(day + 1) AS delay FROM launches
)
GROUP BY log_date
