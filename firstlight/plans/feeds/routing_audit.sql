SELECT log_date, log_type,
    if(mentions_startup, 'startup', 'event') AS text_topic,
    if(log_type = 'startup', 'startup', 'event') AS type_topic,
    mentions_startup <> (log_type IS NOT DISTINCT FROM 'startup') AS misrouted,
    count(*) AS requests
FROM accepted_requests
GROUP BY ALL
