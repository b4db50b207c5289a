WITH versioned AS (SELECT * FROM launches WHERE vs <> ''),
base AS (
    SELECT d.log_date, l.vs
    FROM (SELECT DISTINCT day, log_date FROM versioned) AS d
    JOIN versioned AS l ON l.day BETWEEN d.day - 6 AND d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, mid ORDER BY ts DESC, log_id DESC) = 1
)
SELECT log_date, vs, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM base
GROUP BY log_date, vs
