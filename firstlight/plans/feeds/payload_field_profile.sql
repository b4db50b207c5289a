SELECT key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS requests,
    count(*) / (SELECT count(*) FROM json_requests) AS share,
    min(log_date) AS first_date,
    max(log_date) AS last_date,
    key IN (
        'type', 'mid', 'uid', 'os', 'appid', 'area', 'ch', 'vs', 'evid', 'pgid', 'npgid', 'itemid', 'ts'
    ) AS declared
FROM request_fields
GROUP BY 1, 2
