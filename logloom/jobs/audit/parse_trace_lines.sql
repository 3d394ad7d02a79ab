-- Every trace line with its status and, if it is one, its position.
WITH traced AS (
    SELECT line_id, consumer_group,
           regexp_extract(line_text, '^(.*)\[', 1) AS topic,
           regexp_extract(line_text, '\[([0-9]+)\]', 1)::INT AS partition_no,
           regexp_extract(line_text, '@([0-9]+)', 1)::BIGINT AS log_offset
    FROM trace_lines
    WHERE regexp_full_match(line_text, '[A-Za-z0-9._-]+\[[0-9]{1,9}\]@[0-9]{1,18}\r?')
)
SELECT line_id,
       CASE WHEN topic IS NOT NULL THEN 'ok'
            WHEN regexp_full_match(line_text, '[A-Za-z0-9._-]+\[[0-9]{1,9}\]@-[0-9]{1,18}\r?') THEN 'negative_offset'
            ELSE 'malformed' END AS status,
       topic, partition_no, log_offset, topic || '[' || partition_no || ']@' || log_offset AS position_text
FROM trace_lines LEFT JOIN traced USING (line_id)
