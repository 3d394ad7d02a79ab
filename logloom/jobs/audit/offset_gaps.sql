-- The holes between neighbouring offsets.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
)
SELECT topic, partition_no, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - 1 - lag(log_offset) OVER w AS missing_count,
       lag(arrival_ts) OVER w AS before_ts, arrival_ts AS after_ts
FROM records
WINDOW w AS (PARTITION BY topic, partition_no ORDER BY log_offset)
QUALIFY missing_count > 0
