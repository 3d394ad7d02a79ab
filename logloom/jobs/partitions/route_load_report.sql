-- The load and the heaviest key of each route target and of the error target.
WITH routed AS (
    SELECT coalesce(target_topic, 'error') AS target_topic, coalesce(target_partition, -1) AS target_partition,
           event_key, count(*) AS n
    FROM (SELECT DISTINCT * FROM stream_events) LEFT JOIN key_routes ON route_key = event_key
    GROUP BY 1, 2, 3
)
SELECT target_topic, target_partition, coalesce(sum(n), 0)::BIGINT AS events, count(event_key) AS distinct_keys,
       first(event_key ORDER BY n DESC, event_key) FILTER (event_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (event_key IS NOT NULL), 0) AS top_key_events
FROM (SELECT target_topic, target_partition FROM key_routes UNION SELECT 'error', -1)
LEFT JOIN routed USING (target_topic, target_partition)
GROUP BY 1, 2
