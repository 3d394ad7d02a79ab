-- Why a delay buffer would refuse each event.
SELECT DISTINCT partition_no, log_offset,
       CASE WHEN coalesce(event_key, '') = '' THEN 'no_key'
            WHEN coalesce(event_name, '') = '' THEN 'no_name'
            WHEN event_ts IS NULL THEN 'no_time'
            ELSE 'valid' END AS verdict,
       (coalesce(event_key, '') = '')::INT + (coalesce(event_name, '') = '')::INT + (event_ts IS NULL)::INT AS faults,
       event_key, event_name, event_ts
FROM stream_events
