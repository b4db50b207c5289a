WITH numbered AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY mid ORDER BY day))::INT AS streak FROM launches
)
SELECT mid, min(log_date) AS start_date, max(log_date) AS end_date,
    count(DISTINCT day)::INT AS streak_days,
    count(*) AS launches,
    (min(day) - lag(max(day)) OVER (PARTITION BY mid ORDER BY streak) - 1)::INT AS idle_days_before
FROM numbered
GROUP BY mid, streak
