WITH records AS (
    SELECT DISTINCT topic, partition_no, log_offset, arrival_ts FROM topic_log
),
readers AS (
    SELECT DISTINCT consumer_group, topic, partition_no FROM offset_commits
),
waits AS (
    SELECT consumer_group, topic, partition_no, log_offset,
           greatest(epoch_us(arg_min(commit_ts, commit_id)) - epoch_us(arrival_ts), 0) AS wait_us
    FROM records JOIN offset_commits USING (topic, partition_no)
    WHERE committed_offset > greatest(log_offset, 0)
    GROUP BY consumer_group, topic, partition_no, log_offset, arrival_ts
)
SELECT consumer_group, topic, partition_no,
       count(wait_us) AS covered,
       count(log_offset) - count(wait_us) AS uncovered,
       list(wait_us ORDER BY wait_us NULLS LAST)[(count(wait_us) * 50 + 99) // 100] AS median_wait_us,
       list(wait_us ORDER BY wait_us NULLS LAST)[(count(wait_us) * 99 + 99) // 100] AS p99_wait_us,
       max(wait_us) AS max_wait_us
FROM readers
LEFT JOIN records USING (topic, partition_no)
LEFT JOIN waits USING (consumer_group, topic, partition_no, log_offset)
GROUP BY consumer_group, topic, partition_no
