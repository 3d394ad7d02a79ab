-- Deliveries, failures, retries and acknowledged offsets per partition.
SELECT coalesce(topic, '') AS topic, coalesce(partition_no, -1) AS partition_no,
       count(*) FILTER (error_text IS NULL) AS delivered,
       count(error_text) AS failed,
       count(*) FILTER (attempts > 1) AS retried,
       count(DISTINCT log_offset) FILTER (error_text IS NULL AND log_offset >= 0) AS distinct_offsets,
       min(log_offset) FILTER (error_text IS NULL AND log_offset >= 0) AS first_offset,
       max(log_offset) FILTER (error_text IS NULL AND log_offset >= 0) AS last_offset
FROM delivery_reports
WHERE report_kind = 'message'
GROUP BY 1, 2
