WITH RECURSIVE
links AS (SELECT DISTINCT pgid, npgid FROM page_jumps),
home AS (SELECT pgid FROM page_jumps GROUP BY pgid ORDER BY count(*) DESC, pgid LIMIT 1),
reached(pgid, depth, via_pgid) USING KEY (pgid) AS (
    SELECT pgid, 0, NULL::BIGINT FROM home
    UNION ALL
    SELECT l.npgid, min(r.depth) + 1, min(r.pgid)
    FROM reached AS r JOIN links AS l ON l.pgid = r.pgid
    WHERE l.npgid NOT IN (SELECT pgid FROM recurring.reached)
    GROUP BY l.npgid
)
SELECT pgid, depth, via_pgid
FROM (SELECT pgid FROM links UNION SELECT npgid FROM links) LEFT JOIN reached USING (pgid)
