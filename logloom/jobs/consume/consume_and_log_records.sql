-- One line per record of the default subscription.
WITH subscribed AS (
    SELECT DISTINCT *, try(decode(coalesce(record_value, ''::BLOB))) AS value_text
    FROM topic_log WHERE topic = 'notes' OR regexp_matches(topic, '^audit.*[Tt]opic')
)
SELECT topic, partition_no, log_offset,
       'Message on ' || topic || '[' || partition_no || ']@' || log_offset || ': '
       || coalesce(value_text, hex(record_value)) AS log_line,
       value_text IS NOT NULL AS is_text
FROM subscribed
