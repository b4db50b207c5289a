SELECT log_date, mid, count(DISTINCT (os, ch, area)) AS handsets
FROM launches
WHERE os <> '' AND ch <> '' AND area <> ''
GROUP BY log_date, mid
HAVING handsets >= 3
