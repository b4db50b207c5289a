SELECT pgid, npgid,
    count(*) AS jumps,
    count(DISTINCT nullif(mid, '')) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM page_jumps
GROUP BY pgid, npgid
