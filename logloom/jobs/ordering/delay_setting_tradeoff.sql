-- Late events, mean holding time and peak buffer size per partition and delay.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), timed AS (
    SELECT partition_no, delay_s, epoch_us(arrival_ts) AS arrival_us, epoch_us(event_ts) + delay_s * 1000000 AS due_us
    FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS delay_s FROM valid_events)
), steps AS (
    SELECT partition_no, delay_s, unnest([arrival_us, due_us]) AS instant, unnest([1, -1]) AS step
    FROM timed WHERE arrival_us < due_us
), peaks AS (
    SELECT partition_no, delay_s, max(held) AS peak
    FROM (SELECT *, sum(step) OVER (PARTITION BY partition_no, delay_s ORDER BY instant) AS held FROM steps)
    GROUP BY 1, 2
)
SELECT partition_no, delay_s, count(*) AS events, count(*) FILTER (arrival_us > due_us) AS late_events,
       avg(greatest(due_us - arrival_us, 0)) / 1e6 AS mean_hold_s,
       coalesce(any_value(peak), 0)::BIGINT AS peak_buffered
FROM timed LEFT JOIN peaks USING (partition_no, delay_s)
GROUP BY 1, 2
