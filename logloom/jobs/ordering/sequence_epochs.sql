-- What is released, waits and repeats in each run of a producer's numbers.
WITH usable AS (
    SELECT DISTINCT * FROM sequenced_events WHERE producer_id IS NOT NULL AND seq_no >= 0
), numbered AS (
    SELECT *, greatest(sum((seq_no = 0)::INT) OVER so_far, 1)::BIGINT AS epoch
    FROM usable WINDOW so_far AS (PARTITION BY producer_id ORDER BY arrival_ts, partition_no, log_offset)
), awaited AS (
    SELECT producer_id, epoch, min(seq_no)::BIGINT AS released
    FROM (SELECT producer_id, epoch, unnest([0, seq_no::HUGEINT + 1]) AS seq_no FROM numbered)
    ANTI JOIN numbered USING (producer_id, epoch, seq_no)
    GROUP BY 1, 2
)
SELECT producer_id, epoch, min(arrival_ts) AS started_ts, count(*) AS events, max(seq_no) AS highest_seq, released,
       count(DISTINCT seq_no) FILTER (seq_no > released) AS waiting, count(*) - count(DISTINCT seq_no) AS duplicates
FROM numbered JOIN awaited USING (producer_id, epoch)
GROUP BY producer_id, epoch, released
