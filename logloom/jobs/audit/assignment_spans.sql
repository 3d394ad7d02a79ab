-- Each assignment with the partition's next change, and the last commit made up to each of the two.
WITH changes AS (
    SELECT a.*, arg_max(committed_offset, commit_id) AS last_commit
    FROM assignment_changes a
    LEFT JOIN offset_commits c
      ON c.consumer_group = a.consumer_group AND c.topic = a.topic AND c.partition_no = a.partition_no
     AND c.commit_ts <= a.changed_ts
    GROUP BY ALL
)
SELECT change_id, consumer_group, topic, partition_no, member_name, changed_ts AS assigned_ts,
       lead(changed_ts) OVER w AS ended_ts, lead(change_kind) OVER w AS ended_by,
       CASE WHEN last_commit >= 0 THEN last_commit END AS commit_at_start,
       lead(CASE WHEN last_commit >= 0 THEN last_commit END) OVER w AS commit_at_end
FROM changes
WINDOW w AS (PARTITION BY consumer_group, topic, partition_no ORDER BY change_id)
QUALIFY change_kind = 'assigned'
