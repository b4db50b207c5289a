SELECT mid AS "MID", uid AS "UID", appid AS "APPID", area AS "AREA", os AS "OS", ch AS "CH",
    log_type AS "TYPE", vs AS "VS", log_date AS "LOGDATE", log_hour AS "LOGHOUR", ts AS "TS"
FROM first_launches
