-- One sequence over all partitions, by event time and by time of release.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), merged AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, arrival_ts, partition_no, log_offset) AS merged_no FROM valid_events
)
SELECT partition_no, log_offset, event_ts, merged_no,
       row_number() OVER (ORDER BY greatest(arrival_ts, event_ts + INTERVAL 5 SECOND), merged_no) AS processed_no
FROM merged
