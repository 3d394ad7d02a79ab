-- The records whose schema id is not registered under the expected subject.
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
), schemas AS (
    SELECT * FROM schema_versions
    QUALIFY row_number() OVER (PARTITION BY schema_id ORDER BY subject, version_no) = 1
), expected AS (
    SELECT topic, partition_no, log_offset, schema_id,
           CASE subject_strategy WHEN 'topic' THEN topic
                                 WHEN 'topic_value' THEN topic || '-value'
                                 WHEN 'record' THEN record_name
                                 WHEN 'record_value' THEN record_name || '-value' END AS expected_subject,
           subject IS NOT NULL AS id_known
    FROM frames LEFT JOIN schemas USING (schema_id)
    WHERE header_bytes IS NOT NULL
)
SELECT * FROM expected e
WHERE NOT EXISTS (FROM schema_versions v WHERE v.schema_id = e.schema_id AND v.subject = e.expected_subject)
