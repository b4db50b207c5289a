WITH marks AS (
    SELECT DISTINCT set_key[5:] AS log_date, mid, true AS is_marked
    FROM seen_sets WHERE set_key LIKE 'dau:%'
),
stored AS (SELECT log_date, mid, count(*) AS n FROM dau_history GROUP BY ALL)
SELECT log_date, mid, is_marked IS NOT NULL AS marked, coalesce(n, 0) AS detail_rows,
    CASE
        WHEN n IS NULL THEN 'no_detail'
        WHEN is_marked IS NULL THEN 'not_marked'
        ELSE 'duplicate'
    END AS problem
FROM marks FULL JOIN stored USING (log_date, mid)
WHERE is_marked IS NULL OR n IS DISTINCT FROM 1
