-- uses: ordered_events
SELECT *, coalesce(100 * processed_records / nullif(total_records, 0), 0) AS percent_processed
FROM (
    SELECT
        event_id, job_id, ts, step,
        coalesce(last_status, stored.status, 'queued') AS status,
        coalesce(last_message, stored.message) AS message,
        coalesce(last_progress, 0) AS progress,
        coalesce(last_total, stored.total_records, 0) AS total_records,
        coalesce(last_processed, stored.processed_records, 0) AS processed_records,
        coalesce(last_errors, stored.errors, 0) AS errors
    FROM ordered_events LEFT JOIN job_executions AS stored USING (job_id)
    WHERE coalesce(created_at, first_create) IS NOT NULL
)
