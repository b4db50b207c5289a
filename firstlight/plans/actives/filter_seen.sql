SELECT log_id, log_date, mid, uid, ts
FROM launch_rows AS l
WHERE NOT EXISTS (FROM seen_sets AS s WHERE s.set_key = 'dau:' || l.log_date AND s.mid = l.mid)
