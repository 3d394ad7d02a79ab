-- How each delivery error is to be handled.
SELECT report_id, producer_id, topic, error_text,
       CASE WHEN report_kind = 'error' THEN 'notice'
            WHEN error_text = 'queue full' THEN 'retry'
            ELSE 'permanent' END AS handling,
       CASE WHEN handling = 'retry' THEN if(attempts > 0, attempts::BIGINT * attempts, 0) END AS backoff_s
FROM delivery_reports
WHERE report_kind = 'error' OR (report_kind = 'message' AND error_text IS NOT NULL)
