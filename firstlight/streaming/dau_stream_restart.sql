WITH firsts AS (SELECT min(batch_start) AS batch_start FROM topic_launches GROUP BY log_date, mid)
SELECT batch_start,
    count(*) AS messages,
    count(*) FILTER (status <> 'ok') AS invalid,
    (SELECT count(*) FROM firsts AS f WHERE f.batch_start = m.batch_start) AS recorded
FROM topic_messages AS m
GROUP BY batch_start
