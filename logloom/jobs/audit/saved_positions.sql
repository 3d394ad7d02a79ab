-- The last and the highest saved offset of each group and partition.
WITH traced AS (
    SELECT line_id, consumer_group,
           regexp_extract(line_text, '^(.*)\[', 1) AS topic,
           regexp_extract(line_text, '\[([0-9]+)\]', 1)::INT AS partition_no,
           regexp_extract(line_text, '@([0-9]+)', 1)::BIGINT AS log_offset
    FROM trace_lines
    WHERE regexp_full_match(line_text, '[A-Za-z0-9._-]+\[[0-9]{1,9}\]@[0-9]{1,18}\r?')
), held AS (
    SELECT consumer_group, topic, partition_no, start_offset FROM assignment_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY consumer_group, topic, partition_no)
        AND change_kind = 'assigned'
)
SELECT consumer_group, topic, partition_no,
       max(line_id) AS last_line_id, arg_max(log_offset, line_id) AS last_saved, max(log_offset) AS max_saved,
       count(*) AS line_count, count(DISTINCT log_offset) AS distinct_offsets, count(held.topic) > 0 AS is_held
FROM traced LEFT JOIN held USING (consumer_group, topic, partition_no)
GROUP BY 1, 2, 3
