WITH members AS (
    SELECT mid, day, log_date, ch FROM launches
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, log_id) = 1
),
checks AS (SELECT *, unnest([1, 3, 7, 14, 30]) AS days_after FROM members)
SELECT c.log_date AS cohort_date, c.ch, days_after,
    count(*) AS cohort_devices, count(f.mid) AS retained, count(f.mid) / count(*) AS retention
FROM checks AS c
LEFT JOIN first_launches AS f ON f.mid = c.mid AND f.day = c.day + days_after
WHERE c.day + days_after <= (SELECT max(day) FROM launches)
GROUP BY ALL
