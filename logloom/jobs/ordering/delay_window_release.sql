-- An event leaves once its partition has had an event more than five seconds newer.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY arrival_ts, partition_no, log_offset) AS turn
    FROM valid_events
), passed AS (
    SELECT *,
           min(turn) OVER (
               PARTITION BY partition_no ORDER BY epoch_us(event_ts)
               RANGE BETWEEN 5000001 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS passed_at,
           CASE WHEN passed_at IS NOT NULL THEN greatest(turn, passed_at) END AS released_at
    FROM arrivals
)
SELECT e.partition_no, e.log_offset,
       CASE WHEN e.released_at = e.turn THEN 'late' WHEN e.released_at > e.turn THEN 'on_time' ELSE 'buffered' END
           AS outcome,
       r.log_offset AS released_by_offset, r.arrival_ts AS released_ts,
       CASE WHEN e.released_at IS NOT NULL
            THEN row_number() OVER (PARTITION BY e.partition_no ORDER BY e.released_at NULLS LAST, e.event_ts, e.turn)
       END AS release_no
FROM passed e LEFT JOIN arrivals r ON r.partition_no = e.partition_no AND r.turn = e.released_at
