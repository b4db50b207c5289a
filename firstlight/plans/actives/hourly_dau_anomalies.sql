WITH hours AS (
    SELECT DISTINCT day, log_date, printf('%02d', hour) AS log_hour, days_back::INT AS days_back
    FROM first_launches, range(24) AS clock(hour), range(8) AS week(days_back)
    WHERE day >= (SELECT min(day) + 7 FROM first_launches)
),
counts AS (SELECT day, log_hour, count(*) AS n FROM first_launches GROUP BY ALL),
weeks AS (
    SELECT h.log_date, h.log_hour,
        max(coalesce(n, 0)) FILTER (days_back = 0) AS devices,
        (median(coalesce(n, 0)) FILTER (days_back > 0))::BIGINT AS baseline,
        (mad(coalesce(n, 0)) FILTER (days_back > 0))::BIGINT AS spread
    FROM hours AS h
    LEFT JOIN counts AS c ON c.day = h.day - days_back AND c.log_hour = h.log_hour
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN abs(devices - baseline) <= 4 * greatest(spread, sqrt(baseline), 1) THEN 'normal'
        WHEN devices > baseline THEN 'surge'
        ELSE 'drop'
    END AS verdict
FROM weeks
