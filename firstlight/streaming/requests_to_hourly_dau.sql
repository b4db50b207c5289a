WITH firsts AS (
    SELECT log_date, mid, strftime(epoch_ms(min(ts)), '%H') AS log_hour
    FROM accepted_requests
    WHERE mentions_startup AND mid <> ''
    GROUP BY ALL
)
SELECT log_date, log_hour, count(*) AS devices FROM firsts GROUP BY ALL
