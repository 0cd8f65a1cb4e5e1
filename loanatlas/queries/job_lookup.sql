-- uses: job_history_upsert
WITH cached AS (
    SELECT job_id FROM job_events WHERE ts > (SELECT max(ts) FROM job_events) - INTERVAL 168 HOUR
)
SELECT
    job_id,
    CASE
        WHEN status IS NULL THEN 'none'
        WHEN job_id IN (FROM cached) THEN 'cache'
        ELSE 'history'
    END AS found_in,
    status,
    message,
    if(total_records = 0, 0, 100 * processed_records / total_records) AS percent_processed
FROM (SELECT job_id FROM job_events UNION SELECT job_id FROM job_executions)
LEFT JOIN job_history_upsert USING (job_id)
