-- One row per set of records with equal time, key and value in a partition.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
)
SELECT topic, partition_no, min(log_offset) AS log_offset, max(log_offset) AS last_offset, count(*) AS copies
FROM records WHERE event_ts IS NOT NULL
GROUP BY topic, partition_no, event_ts, record_key, record_value
UNION ALL
SELECT topic, partition_no, log_offset, log_offset, 1 FROM records WHERE event_ts IS NULL
