-- Every record once, with its trace line.
SELECT DISTINCT topic, partition_no, log_offset, event_ts, hex(record_key) AS key_hex,
       sha256(record_value) AS value_sha256, topic || '[' || partition_no || ']@' || log_offset AS trace_line
FROM topic_log
