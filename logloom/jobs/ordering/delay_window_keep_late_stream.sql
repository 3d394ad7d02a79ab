-- An event leaves once its key has had an event more than five seconds newer.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY arrival_ts, partition_no, log_offset) AS turn
    FROM valid_events
), passed AS (
    SELECT *,
           min(turn) OVER (
               PARTITION BY event_key ORDER BY epoch_us(event_ts)
               RANGE BETWEEN 5000001 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS passed_at,
           CASE WHEN passed_at IS NOT NULL THEN greatest(turn, passed_at) END AS released_at
    FROM arrivals
)
SELECT partition_no, log_offset, event_key, event_name, event_ts,
       row_number() OVER (PARTITION BY event_key ORDER BY released_at, event_ts, turn) AS release_no,
       released_at = turn AS is_late
FROM passed
WHERE released_at IS NOT NULL
