-- The newest record of each key, unless that is a tombstone.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
)
SELECT topic, hex(record_key) AS key_hex, partition_no, log_offset,
       coalesce(event_ts, arrival_ts) AS effective_ts, sha256(record_value) AS value_sha256
FROM records
WHERE record_key IS NOT NULL
QUALIFY record_value IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, record_key ORDER BY effective_ts DESC, arrival_ts DESC, partition_no DESC, log_offset DESC
) = 1
