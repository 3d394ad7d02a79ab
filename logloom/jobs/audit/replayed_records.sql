-- The records from the last commit through the last saved offset.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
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
SELECT consumer_group, topic, partition_no, log_offset, count(line_id) AS times_saved
FROM saved
LEFT JOIN commits USING (consumer_group, topic, partition_no)
JOIN records USING (topic, partition_no)
LEFT JOIN traced USING (consumer_group, topic, partition_no, log_offset)
WHERE log_offset BETWEEN coalesce(committed_offset, log_offset) AND saved_offset
GROUP BY 1, 2, 3, 4
