WITH interest AS (
    SELECT log_date, area, itemid,
        count(DISTINCT mid) FILTER (evid = 'clickItem') AS click_devices,
        count(DISTINCT mid) FILTER (evid = 'addCart') AS cart_devices,
        count(DISTINCT mid) FILTER (evid = 'addFavor') AS favor_devices
    FROM actions
    WHERE itemid IS NOT NULL
    GROUP BY ALL
)
SELECT log_date, area,
    (row_number() OVER (
        PARTITION BY log_date, area
        ORDER BY click_devices DESC, cart_devices DESC, favor_devices DESC, itemid
    ))::INT AS place,
    itemid, click_devices, cart_devices, favor_devices
FROM interest
WHERE click_devices > 0
QUALIFY place <= 10
