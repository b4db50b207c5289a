SELECT mid,
    count(*) AS requests,
    min(client_time - ts) AS min_skew_ms,
    quantile_disc(client_time - ts, 0.5) AS median_skew_ms,
    max(client_time - ts) AS max_skew_ms,
    abs(quantile_disc(client_time - ts, 0.5)) > 60000 AS wrong_clock
FROM accepted_requests
WHERE client_time IS NOT NULL AND mid <> ''
GROUP BY mid
