WITH audiences AS (
    SELECT ts // 3600000 * 3600000 AS hour_start, itemid, count(DISTINCT mid) AS devices
    FROM timely_actions
    WHERE evid = 'clickItem' AND itemid IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT a.*, coalesce(b.devices, 0) AS previous_devices, a.devices - coalesce(b.devices, 0) AS gain
    FROM audiences AS a
    LEFT JOIN audiences AS b ON b.itemid = a.itemid AND b.hour_start = a.hour_start - 3600000
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, devices DESC, itemid))::INT AS place,
    itemid, devices, previous_devices, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 5
