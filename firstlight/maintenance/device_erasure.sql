WITH listed AS (SELECT coalesce(list(mid), []) AS mids FROM device_labels WHERE is_bot AND mid <> ''),
stored AS (
    SELECT 'detail' AS store, log_date AS section, [mid] AS named FROM dau_history
    UNION ALL
    SELECT 'seen', set_key, [mid] FROM (SELECT DISTINCT * FROM seen_sets)
    UNION ALL
    SELECT 'archive', file_name,
        if(json_type(body) = 'OBJECT', [body ->> 'mid'], string_split(line_text, '"')[2:-2])
    FROM (SELECT *, try_cast(line_text AS JSON) AS body FROM log_archive)
)
SELECT store, section, count(*) AS rows_before,
    count(*) FILTER (list_has_any(named, mids)) AS erased, rows_before - erased AS rows_after
FROM stored, listed
GROUP BY store, section
