WITH hours AS (
    SELECT DISTINCT day, log_date, printf('%02d', hour) AS log_hour
    FROM first_launches, range(24) AS clock(hour)
),
counts AS (SELECT day, log_hour, count(*) AS n FROM first_launches GROUP BY ALL),
curves AS (
    SELECT h.log_date, h.log_hour,
        coalesce(sum(n) FILTER (c.day = h.day AND c.log_hour = h.log_hour), 0)::BIGINT AS devices,
        coalesce(sum(n) FILTER (c.day = h.day), 0)::BIGINT AS devices_so_far,
        coalesce(sum(n) FILTER (c.day < h.day AND c.log_hour = h.log_hour), 0)::BIGINT
            AS yesterday_devices,
        coalesce(sum(n) FILTER (c.day < h.day), 0)::BIGINT AS yesterday_so_far
    FROM hours AS h
    LEFT JOIN counts AS c ON c.day BETWEEN h.day - 1 AND h.day AND c.log_hour <= h.log_hour
    GROUP BY ALL
)
SELECT *, (devices_so_far - yesterday_so_far) / nullif(yesterday_so_far, 0) AS growth
FROM curves
