-- Counts, ranges and sizes per partition.
WITH delivered AS (
    SELECT *, count(*) AS deliveries FROM topic_log GROUP BY ALL
)
SELECT topic, partition_no, count(*) AS records, (sum(deliveries) - count(*))::BIGINT AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - count(*) AS missing_offsets,
       count(*) - count(record_key) AS null_keys, count(*) - count(record_value) AS tombstones,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM delivered
GROUP BY 1, 2
