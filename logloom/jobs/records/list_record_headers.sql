-- One row per header of each record.
WITH records AS (
    SELECT DISTINCT * FROM topic_log
)
SELECT topic, partition_no, log_offset, header_no, header.header_key, hex(header.header_value) AS value_hex,
       try(decode(header.header_value)) AS value_text,
       header_no = max(header_no) OVER (PARTITION BY topic, partition_no, log_offset, header.header_key) AS is_last
FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS header_no FROM records)
