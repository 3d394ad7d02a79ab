WITH records AS (
    SELECT *, max(arrival_ts) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS ready_ts
    FROM (
        SELECT DISTINCT topic, partition_no, log_offset, arrival_ts, octet_length(record_value)::INT AS value_bytes
        FROM topic_log
    )
),
changes AS (
    SELECT *, lead(changed_ts) OVER (PARTITION BY consumer_group, topic, partition_no ORDER BY change_id) AS end_ts
    FROM assignment_changes
),
saved AS (
    SELECT consumer_group, topic, partition_no, log_offset, value_bytes,
           min(change_id) AS change_id, arg_min(member_name, change_id) AS member_name
    FROM records JOIN changes USING (topic, partition_no)
    WHERE change_kind = 'assigned' AND (end_ts IS NULL OR end_ts > ready_ts)
    GROUP BY ALL
)
SELECT consumer_group, topic, partition_no, log_offset, change_id, member_name,
       max(log_offset) OVER (
           PARTITION BY consumer_group, topic, partition_no ORDER BY change_id
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS resumed_after,
       topic || '[' || partition_no || ']@' || log_offset AS trace_line,
       value_bytes
FROM saved
