SELECT log_date, grouping(area, os, ch, vs)::INT AS rolled_up, area, os, ch, vs, count(*) AS devices
FROM first_launches
GROUP BY log_date, CUBE (area, os, ch, vs)
