-- The ranges of missing numbers, and the numbers above each.
WITH usable AS (
    SELECT DISTINCT * FROM sequenced_events WHERE producer_id IS NOT NULL AND seq_no >= 0
), numbers AS (
    SELECT *, lag(seq_no, 1, -1) OVER (PARTITION BY producer_id ORDER BY seq_no) AS previous,
           count(*) OVER (PARTITION BY producer_id ORDER BY seq_no DESC) AS from_here
    FROM (SELECT DISTINCT producer_id, seq_no FROM usable)
)
SELECT producer_id, row_number() OVER w AS gap_no, previous + 1 AS first_missing, seq_no - 1 AS last_missing,
       seq_no - 1 - previous AS missing_count, from_here AS blocked_events,
       from_here - lead(from_here, 1, 0) OVER w AS next_run
FROM numbers
WHERE seq_no - 1 > previous
WINDOW w AS (PARTITION BY producer_id ORDER BY seq_no)
