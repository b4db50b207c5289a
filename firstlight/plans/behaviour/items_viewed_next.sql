WITH clicks AS (
    SELECT mid, itemid, lead(itemid) OVER device AS next_itemid, lead(ts) OVER device - ts AS pause
    FROM actions
    WHERE evid = 'clickItem' AND itemid IS NOT NULL
    WINDOW device AS (PARTITION BY mid ORDER BY ts, log_id)
),
pairs AS (
    SELECT itemid, next_itemid, count(DISTINCT mid) AS devices, count(*) AS moves
    FROM clicks
    WHERE pause <= 1800000 AND next_itemid <> itemid
    GROUP BY ALL
)
SELECT itemid,
    (row_number() OVER (PARTITION BY itemid ORDER BY devices DESC, moves DESC, next_itemid))::INT AS place,
    next_itemid, devices, moves, moves / sum(moves) OVER (PARTITION BY itemid) AS share
FROM pairs
QUALIFY place <= 5
