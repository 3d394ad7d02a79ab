-- Records, bytes and late records per topic and event-time minute.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
)
SELECT topic, date_trunc('minute', coalesce(event_ts, arrival_ts)) AS minute_ts, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (arrival_ts > event_ts + INTERVAL 5 SECOND) AS late_records
FROM records
GROUP BY 1, 2
