WITH rebuilt AS (
    SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
    FROM archive_records
    WHERE contains(line_text, 'startup')
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, line_text) = 1
)
SELECT *, 'archive' AS origin FROM rebuilt
UNION ALL
SELECT *, 'stored' FROM dau_history ANTI JOIN rebuilt USING (log_date)
