WITH stored AS (
    SELECT log_date, mid, true AS is_detail FROM dau_history
    UNION ALL
    SELECT set_key[5:], mid, false FROM seen_sets WHERE set_key LIKE 'dau:%'
),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY log_date DESC) > 7 AS expired FROM stored)
SELECT log_date, expired,
    count(DISTINCT mid) FILTER (is_detail) AS devices,
    count(*) FILTER (is_detail AND NOT expired) AS detail_rows_left,
    count(*) FILTER (NOT is_detail AND NOT expired) AS members_left
FROM ranked
GROUP BY ALL
