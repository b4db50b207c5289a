SELECT vs, os,
    count(*) AS launches,
    count(*) FILTER (pause <= 30000) AS relaunches,
    count(DISTINCT mid) AS devices,
    count(DISTINCT mid) FILTER (pause <= 30000) AS relaunching_devices,
    relaunching_devices / devices AS device_share
FROM (SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) - ts AS pause FROM (
    FROM launches QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY log_id DESC) = 1
))
GROUP BY vs, os
