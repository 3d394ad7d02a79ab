-- The events behind the watermark of all earlier arrivals.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), marked AS (
    SELECT *,
           max(event_ts) OVER (
               ORDER BY arrival_ts, partition_no, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 5 SECOND AS watermark_ts,
           max(event_ts) OVER (
               PARTITION BY partition_no ORDER BY arrival_ts, log_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 5 SECOND AS own_watermark_ts
    FROM valid_events
)
SELECT partition_no, log_offset, event_ts, watermark_ts, epoch_us(watermark_ts) - epoch_us(event_ts) AS late_by_us,
       coalesce(event_ts < own_watermark_ts, false) AS late_in_partition
FROM marked
WHERE event_ts < watermark_ts
