WITH changes AS (
    SELECT *, vs IS DISTINCT FROM lag(vs) OVER (PARTITION BY mid ORDER BY ts, log_id) AS opens
    FROM launches
    WHERE vs <> ''
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY mid ORDER BY ts, log_id))::BIGINT AS period_no
    FROM changes
)
SELECT mid, period_no, vs,
    lag(vs) OVER periods AS previous_vs,
    min(ts) AS valid_from,
    lead(min(ts)) OVER periods AS valid_to,
    count(*) AS launches
FROM numbered
GROUP BY mid, period_no, vs
WINDOW periods AS (PARTITION BY mid ORDER BY period_no)
