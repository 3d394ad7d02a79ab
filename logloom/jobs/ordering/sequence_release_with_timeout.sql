-- A number settles on arrival, or 30 seconds after the first arrival of a higher one.
WITH usable AS (
    SELECT DISTINCT * FROM sequenced_events WHERE producer_id IS NOT NULL AND seq_no >= 0
), counted AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY producer_id, seq_no ORDER BY arrival_ts, partition_no, log_offset) = 1
), numbers AS (
    -- The highest number of each gap stands for the whole gap, as all its numbers have the same deadline.
    SELECT producer_id, seq_no, max(arrival_ts) AS arrival_ts
    FROM (
        SELECT producer_id, seq_no, arrival_ts FROM counted
        UNION ALL
        SELECT producer_id, seq_no - 1, NULL FROM counted WHERE seq_no > 0
    )
    GROUP BY 1, 2
), deadlines AS (
    SELECT *, min(arrival_ts) OVER higher + INTERVAL 30 SECOND AS deadline
    FROM numbers
    WINDOW higher AS (PARTITION BY producer_id ORDER BY seq_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), settled AS (
    SELECT *, max(least(arrival_ts, deadline)) OVER (PARTITION BY producer_id ORDER BY seq_no) AS settled_ts
    FROM deadlines
)
SELECT producer_id, seq_no, 'released' AS outcome, settled_ts AS released_ts,
       seq_no - 1 - lag(seq_no, 1, -1) OVER (PARTITION BY producer_id ORDER BY seq_no) AS skipped_before
FROM settled WHERE arrival_ts <= coalesce(deadline, arrival_ts)
UNION ALL
SELECT producer_id, seq_no, 'expired', NULL, NULL FROM settled WHERE arrival_ts > deadline
