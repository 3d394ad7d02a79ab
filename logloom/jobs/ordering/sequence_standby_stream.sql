-- The events above each producer's lowest missing number.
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
)
SELECT producer_id, seq_no, event_name, arrival_ts AS waiting_since, awaited_seq::BIGINT AS awaited_seq
FROM counted JOIN awaited USING (producer_id)
WHERE seq_no > awaited_seq
