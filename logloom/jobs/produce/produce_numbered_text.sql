-- Each note with its number and its headers.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY created_ts, message_id) - 1 AS message_no FROM outbox WHERE note IS NOT NULL
)
SELECT message_id, message_no, note || ' #' || message_no AS value_text, strlen(value_text)::INT AS value_bytes,
       coalesce(
           array_to_string(list_transform(headers, lambda h: concat(h.header_key, '=', hex(h.header_value))), ','), ''
       ) AS header_text
FROM numbered
