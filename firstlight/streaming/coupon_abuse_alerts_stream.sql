SELECT mid, (ts // 60000 - minutes_back) * 60000 AS window_start,
    count(DISTINCT nullif(uid, '')) FILTER (evid = 'coupon') AS accounts,
    count(*) FILTER (evid = 'coupon') AS coupons,
    count(DISTINCT itemid) FILTER (evid = 'coupon') AS coupon_items
FROM timely_actions, range(5) AS windows(minutes_back)
GROUP BY ALL
HAVING accounts >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
