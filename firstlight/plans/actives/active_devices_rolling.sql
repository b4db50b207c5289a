WITH counts AS (
    SELECT d.log_date,
        count(DISTINCT mid) FILTER (f.day = d.day) AS dau,
        count(DISTINCT mid) FILTER (f.day > d.day - 7) AS wau,
        count(DISTINCT mid) AS mau
    FROM (SELECT DISTINCT day, log_date FROM first_launches) AS d
    JOIN first_launches AS f ON f.day BETWEEN d.day - 29 AND d.day
    GROUP BY ALL
)
SELECT *, dau / mau AS stickiness FROM counts
