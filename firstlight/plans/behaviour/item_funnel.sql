WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY ts, log_id) AS n FROM actions WHERE itemid IS NOT NULL
),
journeys AS (
    SELECT a.log_date, a.mid, a.itemid, count(b.n) > 0 AS has_cart, count(c.n) > 0 AS has_coupon
    FROM (FROM steps WHERE evid = 'clickItem') AS a
    LEFT JOIN (FROM steps WHERE evid = 'addCart') AS b
        ON b.log_date = a.log_date AND b.mid = a.mid AND b.itemid = a.itemid AND b.n > a.n
    LEFT JOIN (FROM steps WHERE evid = 'coupon') AS c
        ON c.log_date = a.log_date AND c.mid = a.mid AND c.itemid = a.itemid AND c.n > b.n
    GROUP BY ALL
)
SELECT log_date,
    count(*) AS clicked,
    count(*) FILTER (has_cart) AS carted,
    count(*) FILTER (has_coupon) AS completed,
    count(*) FILTER (has_coupon) / count(*) AS completion_rate
FROM journeys
GROUP BY ALL
