-- The outcome, version and id of each registration request.
WITH valid AS (
    SELECT *, row_number() OVER (ORDER BY requested_ts, request_id) AS turn
    FROM schema_requests WHERE subject <> '' AND schema_text <> '' AND field_list IS NOT NULL
), ids AS (
    SELECT schema_text, min(schema_id) AS schema_id FROM schema_versions GROUP BY 1
    UNION ALL
    SELECT schema_text,
           (SELECT coalesce(max(schema_id), 0) FROM schema_versions) + row_number() OVER (ORDER BY min(turn))
    FROM valid ANTI JOIN schema_versions USING (schema_text) GROUP BY 1
), created AS (
    SELECT subject, schema_text, min(turn) AS turn
    FROM valid ANTI JOIN schema_versions USING (subject, schema_text) GROUP BY 1, 2
), versions AS (
    SELECT subject, schema_text, NULL AS turn,
           min(version_no) AS version_no, arg_min(schema_id, version_no) AS schema_id
    FROM schema_versions GROUP BY 1, 2
    UNION ALL
    SELECT subject, schema_text, turn,
           (SELECT coalesce(max(version_no), 0) FROM schema_versions s WHERE s.subject = created.subject)
           + row_number() OVER (PARTITION BY subject ORDER BY turn),
           schema_id
    FROM created JOIN ids USING (schema_text)
)
SELECT r.request_id, r.subject,
       CASE WHEN valid.turn IS NULL THEN 'invalid' WHEN valid.turn = v.turn THEN 'created' ELSE 'existing' END
           AS outcome,
       v.version_no::INT AS version_no, v.schema_id
FROM schema_requests r
LEFT JOIN valid USING (request_id)
LEFT JOIN versions v ON v.subject = valid.subject AND v.schema_text = valid.schema_text
