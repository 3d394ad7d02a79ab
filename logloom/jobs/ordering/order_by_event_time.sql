-- Stable event-time ranks per partition and per key.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
)
SELECT partition_no, log_offset, event_key,
       row_number() OVER (PARTITION BY partition_no ORDER BY event_ts, arrival_ts, log_offset) AS partition_rank,
       row_number() OVER by_time AS key_rank,
       row_number() OVER by_arrival - row_number() OVER by_time AS displacement
FROM valid_events
WINDOW by_time AS (PARTITION BY event_key ORDER BY event_ts, arrival_ts, partition_no, log_offset),
       by_arrival AS (PARTITION BY event_key ORDER BY arrival_ts, partition_no, log_offset)
