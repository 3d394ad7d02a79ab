-- Positions on which acknowledgements and the log disagree.
WITH acknowledgements AS (
    SELECT * FROM delivery_reports
    WHERE report_kind = 'message' AND error_text IS NULL AND topic IS NOT NULL AND partition_no >= 0 AND log_offset >= 0
), records AS (
    SELECT DISTINCT * FROM topic_log WHERE topic IN (SELECT topic FROM acknowledgements)
)
SELECT topic, partition_no, log_offset,
       CASE WHEN count(r.arrival_ts) = 0 THEN 'lost'
            WHEN count(report_id) = 0 THEN 'unacknowledged'
            WHEN bool_or(a.record_key IS DISTINCT FROM r.record_key) THEN 'key_mismatch'
            WHEN count(report_id) > 1 THEN 'acknowledged_twice' END AS finding,
       count(report_id) AS acks
FROM records r FULL JOIN acknowledgements a USING (topic, partition_no, log_offset)
GROUP BY 1, 2, 3
HAVING finding IS NOT NULL
