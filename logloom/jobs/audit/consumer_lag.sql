-- Each group's backlog per partition, in records and in time.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), commits AS (
    SELECT consumer_group, topic, partition_no,
           CASE WHEN committed_offset >= 0 THEN committed_offset END AS committed_offset
    FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_no)
), assignments AS (
    SELECT * FROM assignment_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY consumer_group, topic, partition_no)
), readers AS (
    SELECT consumer_group, topic, partition_no, committed_offset,
           CASE WHEN change_kind = 'assigned' THEN member_name END AS member_name
    FROM commits FULL JOIN assignments USING (consumer_group, topic, partition_no)
)
SELECT consumer_group, topic, partition_no, member_name, committed_offset, max(log_offset) + 1 AS end_offset,
       count(*) FILTER (log_offset >= coalesce(committed_offset, log_offset)) AS lag_records,
       coalesce(
           epoch_us(max(arrival_ts))
           - epoch_us(min(arrival_ts) FILTER (log_offset >= coalesce(committed_offset, log_offset))),
           0
       ) AS lag_us
FROM readers LEFT JOIN records USING (topic, partition_no)
GROUP BY 1, 2, 3, 4, 5
