-- Events below a producer's lowest missing number are released by the last of their predecessors.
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
), settled AS (
    SELECT partition_no, log_offset, if(seq_no < awaited_seq, 'released', 'waiting') AS outcome,
           CASE WHEN seq_no < awaited_seq THEN max(arrival_ts) OVER (PARTITION BY producer_id ORDER BY seq_no) END
               AS released_ts
    FROM counted JOIN awaited USING (producer_id)
)
SELECT partition_no, log_offset, producer_id, seq_no, event_name, coalesce(outcome, 'duplicate') AS outcome,
       released_ts, epoch_us(released_ts) - epoch_us(arrival_ts) AS wait_us
FROM usable LEFT JOIN settled USING (partition_no, log_offset)
