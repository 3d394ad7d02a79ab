-- After each arrival, the stand-by holds what has arrived less what has been released.
WITH usable AS (
    SELECT DISTINCT * FROM sequenced_events WHERE producer_id IS NOT NULL AND seq_no >= 0
), counted AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY producer_id, seq_no ORDER BY arrival_ts, partition_no, log_offset) = 1
), awaited AS (
    SELECT producer_id, min(candidate) AS awaited_seq
    FROM (SELECT producer_id, unnest([0, seq_no::HUGEINT + 1]) AS candidate FROM usable) c
    WHERE NOT EXISTS (FROM usable u WHERE u.producer_id = c.producer_id AND u.seq_no = c.candidate)
    GROUP BY 1
), arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY arrival_ts, partition_no, log_offset) AS turn
    FROM counted
), releases AS (
    SELECT producer_id, released_at AS turn, count(*) AS released, min(arrival_ts) AS oldest_ts
    FROM (
        SELECT producer_id, arrival_ts, max(turn) OVER (PARTITION BY producer_id ORDER BY seq_no) AS released_at
        FROM arrivals JOIN awaited USING (producer_id) WHERE seq_no < awaited_seq
    )
    GROUP BY 1, 2
), sizes AS (
    SELECT *, turn - coalesce(sum(released) OVER (PARTITION BY producer_id ORDER BY turn), 0)::BIGINT AS waiting
    FROM arrivals LEFT JOIN releases USING (producer_id, turn)
)
SELECT producer_id, max(waiting) AS peak_waiting,
       CASE WHEN max(waiting) > 0 THEN first(arrival_ts ORDER BY waiting DESC, turn) END AS peak_ts,
       arg_max(waiting, turn) AS final_waiting, max(epoch_us(arrival_ts) - epoch_us(oldest_ts)) AS max_wait_us
FROM sizes
GROUP BY 1
