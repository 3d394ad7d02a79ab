-- Each record's new offset, and the event time that its copy carries.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), stamped AS (
    SELECT *, list_filter(headers, lambda h: h.header_key = 'event_ts_us') AS stamps FROM records
), carried AS (
    SELECT *,
           CASE WHEN regexp_full_match(hex(stamps[-1].header_value), '(3[0-9]){1,17}')
                THEN decode(stamps[-1].header_value)::BIGINT END AS carried_us
    FROM stamped
)
SELECT topic, partition_no, log_offset,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY arrival_ts, log_offset) - 1 AS target_offset,
       coalesce(make_timestamptz(carried_us), event_ts) AS original_ts,
       CASE WHEN carried_us IS NOT NULL THEN 'header' WHEN event_ts IS NOT NULL THEN 'record' ELSE 'none' END
           AS time_source,
       epoch_us(original_ts)::VARCHAR AS header_text,
       (coalesce(len(headers) - len(stamps), 0) + (original_ts IS NOT NULL)::INT)::INT AS header_count
FROM carried
