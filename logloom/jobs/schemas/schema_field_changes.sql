-- The fields in which each version differs from the one before it.
WITH steps AS (
    SELECT *, lag(version_no) OVER w AS previous_version, lag(field_list) OVER w AS old_list
    FROM schema_versions WINDOW w AS (PARTITION BY subject ORDER BY version_no)
    QUALIFY previous_version IS NOT NULL
), older AS (
    SELECT subject, version_no, previous_version, entry.field_no, arg_min(entry, place) AS field
    FROM (SELECT *, unnest(old_list) AS entry, generate_subscripts(old_list, 1) AS place FROM steps)
    WHERE entry.field_no IS NOT NULL GROUP BY ALL
), newer AS (
    SELECT subject, version_no, previous_version, entry.field_no, arg_min(entry, place) AS field
    FROM (SELECT *, unnest(field_list) AS entry, generate_subscripts(field_list, 1) AS place FROM steps)
    WHERE entry.field_no IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT subject, version_no, field_no, previous_version,
           CASE WHEN o.field IS NULL THEN 'added' WHEN n.field IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           o.field.field_name AS old_name, o.field.field_type AS old_type,
           n.field.field_name AS new_name, n.field.field_type AS new_type
    FROM older o FULL JOIN newer n USING (subject, version_no, previous_version, field_no)
    WHERE o.field IS DISTINCT FROM n.field
)
SELECT *, bool_and(change_kind = 'added') OVER (PARTITION BY subject, version_no) AS version_compatible
FROM changes
