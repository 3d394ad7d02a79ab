-- Each key's FNV-1a hash and its partition of three and of four.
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
)
SELECT hex(record_key) AS key_hex, count(*) AS records, hash_unsigned, h::INT AS hash_signed,
       if(record_key = 'hub', 0, greatest((h % 3 + 3) % 3, 1))::INT AS partition_of_3,
       if(record_key = 'hub', 0, greatest((h % 4 + 4) % 4, 1))::INT AS partition_of_4,
       partition_of_3 <> partition_of_4 AS moves
FROM hashed
WHERE record_key IS NOT NULL
GROUP BY record_key, hash_unsigned, h
