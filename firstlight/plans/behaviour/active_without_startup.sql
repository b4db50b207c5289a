SELECT log_date,
    count(*) FILTER (a.mid IS NULL) AS startup_only,
    count(*) FILTER (l.mid IS NULL) AS event_only,
    count(*) FILTER (a.mid = l.mid) AS in_both,
    count(*) FILTER (l.mid IS NULL) / count(*) AS missed_share
FROM first_launches AS l
FULL JOIN (SELECT DISTINCT log_date, mid FROM actions) AS a USING (log_date, mid)
GROUP BY ALL
