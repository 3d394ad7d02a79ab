-- The status and the parts of every frame.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
), frames AS (
    SELECT *,
           CASE WHEN octet_length(record_value) < 5 OR hex(record_value)[1:2] <> '00' THEN NULL
                WHEN value_format <> 'PROTOBUF' AND record_value IS NOT NULL THEN 5
                WHEN hex(record_value)[11:12] = '00' THEN 6
                WHEN hex(record_value)[11:14] = '0200' THEN 7 END AS header_bytes,
           try_cast('0x' || hex(record_value)[3:10] AS BIGINT) AS schema_id
    FROM records JOIN topic_settings USING (topic)
    WHERE value_format IN ('PROTOBUF', 'AVRO', 'JSON_SCHEMA')
)
SELECT topic, partition_no, log_offset,
       CASE WHEN record_value IS NULL THEN 'no_value'
            WHEN octet_length(record_value) < 5 THEN 'too_short'
            WHEN hex(record_value)[1:2] <> '00' THEN 'bad_magic'
            WHEN header_bytes IS NULL THEN 'bad_index'
            ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'bad_index') THEN schema_id END AS schema_id,
       header_bytes, substring(hex(record_value), 2 * header_bytes + 1) AS payload_hex
FROM frames
