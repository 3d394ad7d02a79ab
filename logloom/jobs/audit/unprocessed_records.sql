-- The records of each group's topics that are on none of its trace lines.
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
)
SELECT consumer_group, topic, partition_no, log_offset,
       coalesce(log_offset < saved_offset, false) AS is_skipped, arrival_ts
FROM records
JOIN (SELECT DISTINCT consumer_group, topic FROM traced) USING (topic)
LEFT JOIN saved USING (consumer_group, topic, partition_no)
ANTI JOIN traced USING (consumer_group, topic, partition_no, log_offset)
