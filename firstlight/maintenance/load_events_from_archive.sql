SELECT mid, uid, appid, area, os, log_type, body ->> 'evid' AS evid,
    try_cast(regexp_extract(body ->> 'pgid', '^-?[0-9]+$') AS BIGINT) AS pgid,
    try_cast(regexp_extract(body ->> 'npgid', '^-?[0-9]+$') AS BIGINT) AS npgid,
    try_cast(regexp_extract(body ->> 'itemid', '^-?[0-9]+$') AS BIGINT) AS itemid,
    ts, log_date
FROM archive_records
WHERE NOT contains(line_text, 'startup')
