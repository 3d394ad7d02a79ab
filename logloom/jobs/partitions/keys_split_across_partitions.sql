-- The keys that occur in several partitions of a topic.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
)
SELECT topic, hex(record_key) AS key_hex, count(*) AS partition_count, sum(n)::BIGINT AS records,
       first(partition_no ORDER BY n DESC, partition_no) AS main_partition, (sum(n) - max(n))::BIGINT AS stray_records
FROM (SELECT topic, record_key, partition_no, count(*) AS n FROM records WHERE record_key <> '' GROUP BY ALL)
GROUP BY 1, 2
HAVING count(*) > 1
