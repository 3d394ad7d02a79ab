-- The commits of both batching rules; a record belongs to the next commit at or after it.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), numbered AS (
    SELECT topic, partition_no, log_offset, unnest(['every_5', 'first_then_10']) AS rule_name,
           row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS n,
           count(*) OVER (PARTITION BY topic, partition_no) AS total
    FROM records
), committing AS (
    SELECT * FROM numbered WHERE if(rule_name = 'every_5', n % 5 = 0 OR n = total, n % 10 = 1)
)
SELECT r.topic, r.partition_no, r.rule_name,
       row_number() OVER (PARTITION BY r.topic, r.partition_no, r.rule_name ORDER BY c.log_offset) AS commit_no,
       min(r.log_offset) AS first_offset, c.log_offset + 1 AS committed_offset, count(*)::INT AS records
FROM numbered r
ASOF JOIN committing c
  ON r.topic = c.topic AND r.partition_no = c.partition_no AND r.rule_name = c.rule_name AND r.n <= c.n
GROUP BY r.topic, r.partition_no, r.rule_name, c.log_offset
