-- The events that were not late and are no longer buffered, in event-time order.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), released AS (
    SELECT * FROM valid_events
    WINDOW so_far AS (PARTITION BY partition_no ORDER BY arrival_ts, log_offset)
    QUALIFY event_ts + INTERVAL 5 SECOND >= max(event_ts) OVER so_far
        AND event_ts + INTERVAL 5 SECOND < max(event_ts) OVER (PARTITION BY partition_no)
)
SELECT partition_no, log_offset, event_key, event_name, event_ts,
       row_number() OVER (PARTITION BY partition_no ORDER BY event_ts, arrival_ts, log_offset) AS release_no
FROM released
