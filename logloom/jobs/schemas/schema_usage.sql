-- The well-framed records per topic and schema id, with what the catalogue knows of the id.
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
), latest AS (
    SELECT * FROM schema_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)
), usage AS (
    SELECT topic, schema_id, count(*) AS records,
           min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
    FROM frames WHERE header_bytes IS NOT NULL GROUP BY 1, 2
)
SELECT usage.*,
       (SELECT count(DISTINCT subject) FROM schema_versions v WHERE v.schema_id = usage.schema_id) AS subjects,
       schema_format, record_name, schema_id IN (SELECT schema_id FROM latest) AS is_latest
FROM usage LEFT JOIN schemas USING (schema_id)
