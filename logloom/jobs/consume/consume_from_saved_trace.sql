-- The records of each held partition behind its trace, or else from its last commit on.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), held AS (
    SELECT consumer_group, topic, partition_no, start_offset FROM assignment_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY consumer_group, topic, partition_no)
        AND change_kind = 'assigned'
), traced AS (
    SELECT line_id, consumer_group,
           regexp_extract(line_text, '^(.*)\[', 1) AS topic,
           regexp_extract(line_text, '\[([0-9]+)\]', 1)::INT AS partition_no,
           regexp_extract(line_text, '@([0-9]+)', 1)::BIGINT AS log_offset
    FROM trace_lines
    WHERE regexp_full_match(line_text, '[A-Za-z0-9._-]+\[[0-9]{1,9}\]@[0-9]{1,18}\r?')
), saved AS (
    SELECT consumer_group, topic, partition_no, arg_max(log_offset, line_id) AS saved_offset
    FROM traced GROUP BY ALL
), commits AS (
    SELECT consumer_group, topic, partition_no,
           CASE WHEN committed_offset >= 0 THEN committed_offset END AS committed_offset
    FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_no)
)
SELECT consumer_group, topic, partition_no, log_offset,
       CASE WHEN saved_offset IS NOT NULL THEN 'trace'
            WHEN committed_offset IS NOT NULL THEN 'commit'
            ELSE 'earliest' END AS start_source,
       topic || '[' || partition_no || ']@' || log_offset AS trace_line, octet_length(record_value)::INT AS value_bytes
FROM held
LEFT JOIN saved USING (consumer_group, topic, partition_no)
LEFT JOIN commits USING (consumer_group, topic, partition_no)
JOIN records USING (topic, partition_no)
WHERE coalesce(log_offset > saved_offset, log_offset >= committed_offset, true)
