-- Each request's fields against those of its subject's latest version.
WITH latest AS (
    SELECT * FROM schema_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)
), pairs AS (
    SELECT request_id, version_no, latest.field_list AS old_list, r.field_list
    FROM schema_requests r JOIN latest USING (subject)
    WHERE subject <> '' AND r.schema_text <> '' AND r.field_list IS NOT NULL
), older AS (
    SELECT request_id, entry.field_no, arg_min(entry, place) AS field
    FROM (SELECT *, unnest(old_list) AS entry, generate_subscripts(old_list, 1) AS place FROM pairs)
    WHERE entry.field_no IS NOT NULL GROUP BY ALL
), newer AS (
    SELECT request_id, entry.field_no, arg_min(entry, place) AS field
    FROM (SELECT *, unnest(field_list) AS entry, generate_subscripts(field_list, 1) AS place FROM pairs)
    WHERE entry.field_no IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT request_id, version_no AS against_version,
           count(new_field) FILTER (old_field IS NULL)::INT AS added,
           count(old_field) FILTER (new_field IS NULL)::INT AS removed,
           count(old_field) FILTER (new_field IS NOT NULL AND new_field IS DISTINCT FROM old_field)::INT AS changed
    FROM pairs LEFT JOIN (
        SELECT request_id, older.field AS old_field, newer.field AS new_field
        FROM older FULL JOIN newer USING (request_id, field_no)
    ) USING (request_id)
    GROUP BY 1, 2
)
SELECT request_id,
       CASE WHEN coalesce(subject, '') = '' OR coalesce(schema_text, '') = '' OR field_list IS NULL THEN 'invalid'
            WHEN against_version IS NULL THEN 'new_subject'
            WHEN removed + changed = 0 THEN 'compatible'
            ELSE 'incompatible' END AS verdict,
       against_version, added, removed, changed
FROM schema_requests LEFT JOIN counts USING (request_id)
