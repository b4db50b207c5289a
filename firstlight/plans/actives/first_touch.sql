SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ts
FROM first_launches
