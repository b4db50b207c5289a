SELECT mid, log_id, uid, area, os, ch, vs, ts, log_date
FROM launches ANTI JOIN dau_history USING (mid)
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY batch_start, ts, log_id) = 1
