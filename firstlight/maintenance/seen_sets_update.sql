SELECT DISTINCT set_key, mid, false AS added FROM seen_sets
UNION ALL
SELECT *, true FROM (SELECT 'dau:' || log_date, mid FROM launches EXCEPT FROM seen_sets)
