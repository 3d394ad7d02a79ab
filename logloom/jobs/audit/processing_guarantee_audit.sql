-- Records saved once, repeatedly and never, and the guarantee that follows.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), traced AS (
    SELECT line_id, consumer_group,
           regexp_extract(line_text, '^(.*)\[', 1) AS topic,
           regexp_extract(line_text, '\[([0-9]+)\]', 1)::INT AS partition_no,
           regexp_extract(line_text, '@([0-9]+)', 1)::BIGINT AS log_offset
    FROM trace_lines
    WHERE regexp_full_match(line_text, '[A-Za-z0-9._-]+\[[0-9]{1,9}\]@[0-9]{1,18}\r?')
), commits AS (
    SELECT consumer_group, topic, partition_no,
           CASE WHEN committed_offset >= 0 THEN committed_offset END AS committed_offset
    FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_no)
), saves AS (
    SELECT consumer_group, topic, partition_no, log_offset, count(*) AS lines FROM traced GROUP BY ALL
), due AS (
    SELECT consumer_group, topic, partition_no, log_offset, true AS in_log
    FROM (SELECT DISTINCT consumer_group, topic, partition_no FROM traced) JOIN records USING (topic, partition_no)
)
SELECT consumer_group, topic, partition_no,
       count(*) FILTER (in_log AND lines = 1) AS saved_once,
       count(*) FILTER (in_log AND lines > 1) AS saved_repeatedly,
       count(*) FILTER (lines IS NULL AND log_offset < committed_offset) AS lost,
       count(*) FILTER (in_log IS NULL) AS not_in_log,
       CASE WHEN lost = 0 AND saved_repeatedly = 0 THEN 'exactly_once'
            WHEN lost = 0 THEN 'at_least_once'
            WHEN saved_repeatedly = 0 THEN 'at_most_once'
            ELSE 'neither' END AS verdict
FROM (FROM due FULL JOIN saves USING (consumer_group, topic, partition_no, log_offset))
LEFT JOIN commits USING (consumer_group, topic, partition_no)
GROUP BY 1, 2, 3
