-- Each subject's highest version, with its record name taken apart.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY subject) AS versions, string_split(record_name, '.') AS parts
    FROM schema_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)
)
SELECT subject, versions, version_no, schema_id, schema_format, schema_text, len(field_list)::INT AS field_count,
       CASE WHEN len(parts) = 1 THEN '' ELSE array_to_string(parts[:-2], '.') END AS package_name,
       if(parts[-1][1] BETWEEN 'a' AND 'z', upper(parts[-1][1]) || parts[-1][2:], parts[-1]) AS message_name
FROM latest
