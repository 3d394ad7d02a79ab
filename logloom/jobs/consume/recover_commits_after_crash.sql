-- The commits that bring each held partition in line with its trace.
WITH held AS (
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
), based AS (
    SELECT *, coalesce(committed_offset, greatest(saved_offset - 20, 0)) AS base
    FROM held JOIN saved USING (consumer_group, topic, partition_no)
    LEFT JOIN commits USING (consumer_group, topic, partition_no)
)
SELECT consumer_group, topic, partition_no, saved_offset, committed_offset,
       if(base < saved_offset, base + 1, saved_offset + 1) AS first_commit,
       greatest(saved_offset - base, 0) + 1 AS commit_count, saved_offset + 1 AS resume_offset,
       coalesce(committed_offset > saved_offset + 1, false) AS rewinds
FROM based
