-- The records of each held partition from its last commit on.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), held AS (
    SELECT consumer_group, topic, partition_no, start_offset FROM assignment_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY consumer_group, topic, partition_no)
        AND change_kind = 'assigned'
), commits AS (
    SELECT consumer_group, topic, partition_no,
           CASE WHEN committed_offset >= 0 THEN committed_offset END AS committed_offset
    FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_no)
)
SELECT consumer_group, topic, partition_no, log_offset, committed_offset AS start_offset,
       octet_length(record_value)::INT AS value_bytes
FROM held LEFT JOIN commits USING (consumer_group, topic, partition_no) JOIN records USING (topic, partition_no)
WHERE committed_offset IS NULL OR log_offset >= committed_offset
