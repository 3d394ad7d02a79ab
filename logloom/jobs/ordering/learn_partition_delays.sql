-- The least training delay that covers 95% of a partition's training events.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), delays AS (
    SELECT partition_no, least(greatest(epoch_us(arrival_ts) - epoch_us(event_ts), 0), 60000000) AS delay_us,
           2 * epoch_us(arrival_ts) <= epoch_us(min(arrival_ts) OVER ()) + epoch_us(max(arrival_ts) OVER ())
               AS is_training
    FROM valid_events
), learned AS (
    SELECT partition_no, list_sort(list(delay_us))[(count(*) * 95 + 99) // 100] AS learned_us
    FROM delays WHERE is_training GROUP BY 1
)
SELECT partition_no, count(*) FILTER (is_training) AS train_events, count(*) FILTER (NOT is_training) AS test_events,
       learned_us / 1e6 AS delay_s, count(*) FILTER (NOT is_training AND delay_us > learned_us) AS test_late
FROM delays JOIN learned USING (partition_no)
GROUP BY partition_no, learned_us
