-- Each partition's watermark per minute, and the least of all partitions at that minute.
WITH valid_events AS (
    SELECT DISTINCT * FROM stream_events
    WHERE event_ts IS NOT NULL AND event_key <> '' AND event_name <> ''
), minutes AS (
    SELECT partition_no, date_trunc('minute', arrival_ts) AS minute_ts, count(*) AS events,
           max(max(event_ts)) OVER (PARTITION BY partition_no ORDER BY minute_ts) - INTERVAL 5 SECOND AS watermark_ts
    FROM valid_events GROUP BY 1, 2
), beside_others AS (
    SELECT m.*, other.partition_no AS other_partition, max(other.watermark_ts) AS other_ts
    FROM minutes m JOIN minutes other ON other.minute_ts <= m.minute_ts GROUP BY ALL
)
SELECT partition_no, minute_ts, events, watermark_ts, min(other_ts) AS merged_watermark_ts,
       watermark_ts = min(other_ts) AS is_slowest
FROM beside_others
GROUP BY 1, 2, 3, 4
