WITH steps AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, log_id) AS n FROM actions),
routes AS (
    SELECT a.pgid AS page_1, b.pgid AS page_2, c.pgid AS page_3, c.npgid AS page_4,
        count(*) AS walks, count(DISTINCT a.mid) AS devices
    FROM steps AS a
    JOIN steps AS b ON b.mid = a.mid AND b.n = a.n + 1 AND b.pgid = a.npgid AND b.ts - a.ts <= 1800000
    JOIN steps AS c ON c.mid = b.mid AND c.n = b.n + 1 AND c.pgid = b.npgid AND c.ts - b.ts <= 1800000
    WHERE a.pgid IS NOT NULL AND c.npgid IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY walks DESC, page_1, page_2, page_3, page_4))::INT AS place, *
FROM routes
QUALIFY place <= 100
