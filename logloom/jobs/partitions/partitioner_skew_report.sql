-- The load of four partitions under three partitioning rules.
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
), placed AS (
    SELECT *,
           CASE WHEN rule_name = 'plain' THEN (h % 4 + 4) % 4
                WHEN record_key = 'hub' THEN 0
                WHEN rule_name = 'zero_to_one' THEN greatest((h % 4 + 4) % 4, 1)
                ELSE 1 + (h % 3 + 3) % 3 END::INT AS target_partition
    FROM (SELECT *, unnest(['plain', 'zero_to_one', 'reserved']) AS rule_name FROM hashed)
), slots AS (
    SELECT topic, rule_name, count(*) AS total, unnest([0, 1, 2, 3]) AS target_partition FROM placed GROUP BY 1, 2
)
SELECT topic, rule_name, target_partition, count(log_offset) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(log_offset) / (total / 4) AS load_factor
FROM slots LEFT JOIN placed USING (topic, rule_name, target_partition)
GROUP BY topic, rule_name, target_partition, total
