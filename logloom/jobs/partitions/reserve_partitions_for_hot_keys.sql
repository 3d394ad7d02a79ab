-- Sixteen partitions per topic, of which up to four belong to keys with 2% or more.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), hashed AS (
    SELECT *,
           list_reduce(
               list_transform(regexp_extract_all(coalesce(hex(record_key), ''), '..'), lambda b: ('0x' || b)::BIGINT),
               lambda h, b: xor(h, b) * 16777619 % 4294967296,
               2166136261::BIGINT
           ) AS hash_unsigned,
           (hash_unsigned + 2147483648) % 4294967296 - 2147483648 AS h
    FROM records
), hot AS (
    SELECT topic, record_key, row_number() OVER (PARTITION BY topic ORDER BY n DESC, record_key) - 1 AS own_partition
    FROM (
        SELECT topic, record_key, count(*) AS n, sum(count(*)) OVER (PARTITION BY topic) AS total
        FROM records GROUP BY 1, 2
    )
    WHERE record_key IS NOT NULL
    QUALIFY own_partition < 4 AND n * 50 >= total
), placed AS (
    SELECT *, coalesce(own_partition, r + (h % (16 - r) + 16 - r) % (16 - r))::INT AS target_partition
    FROM (SELECT *, (SELECT count(*) FROM hot WHERE hot.topic = hashed.topic) AS r FROM hashed)
    LEFT JOIN hot USING (topic, record_key)
)
SELECT topic, partition_no, log_offset, target_partition,
       row_number() OVER (PARTITION BY topic, target_partition ORDER BY arrival_ts, partition_no, log_offset) - 1
           AS target_offset,
       own_partition IS NOT NULL AS is_reserved
FROM placed
