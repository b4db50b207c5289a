WITH zoned AS (
    SELECT time_zone, mid, ts, timezone(time_zone, timezone('UTC', epoch_ms(ts))) AS wall_clock
    FROM launches,
        unnest(['UTC', 'Asia/Shanghai', 'Asia/Kolkata', 'America/New_York']) AS zones(time_zone)
),
firsts AS (
    SELECT time_zone, strftime(wall_clock, '%Y-%m-%d') AS log_date, mid,
        strftime(arg_min(wall_clock, ts), '%H') AS log_hour
    FROM zoned
    GROUP BY ALL
)
SELECT time_zone, log_date, log_hour, count(*) AS devices
FROM firsts
GROUP BY ALL
