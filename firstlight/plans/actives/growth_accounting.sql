WITH visits AS (
    SELECT day, log_date,
        day - lag(day) OVER (PARTITION BY mid ORDER BY day) AS since,
        lead(day) OVER (PARTITION BY mid ORDER BY day) - day AS until
    FROM first_launches
)
SELECT log_date,
    count(*) AS devices,
    count(*) FILTER (since IS NULL) AS new_devices,
    count(*) FILTER (since = 1) AS retained,
    count(*) FILTER (since > 1) AS returned,
    (SELECT count(*) FROM visits AS y WHERE y.day = v.day - 1 AND y.until IS DISTINCT FROM 1) AS lapsed
FROM visits AS v
GROUP BY day, log_date
