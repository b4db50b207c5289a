SELECT log_date,
    count(DISTINCT mid) AS devices,
    count(DISTINCT nullif(uid, '')) AS accounts,
    count(*) AS launches,
    count(DISTINCT mid) - count(DISTINCT mid) FILTER (uid <> '') AS logged_out_devices,
    count(*) / count(DISTINCT mid) AS launches_per_device
FROM launches
GROUP BY ALL
