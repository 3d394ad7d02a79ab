-- The records of each held partition from the start that its assignment names.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), held AS (
    SELECT consumer_group, topic, partition_no, start_offset FROM assignment_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY consumer_group, topic, partition_no)
        AND change_kind = 'assigned'
)
SELECT consumer_group, topic, partition_no, log_offset,
       row_number() OVER (PARTITION BY consumer_group, topic, partition_no ORDER BY log_offset) AS read_no,
       hex(record_key) AS key_hex, octet_length(record_value)::INT AS value_bytes
FROM held JOIN records USING (topic, partition_no)
WHERE CASE WHEN start_offset >= 0 THEN log_offset >= start_offset ELSE start_offset IS DISTINCT FROM -1 END
