-- uses: ordered_events, job_state_timeline
WITH offences AS (
    SELECT *, 'unknown_job' AS violation
    FROM ordered_events ANTI JOIN job_state_timeline USING (job_id)
    UNION ALL
    SELECT *, 'unknown_status' FROM ordered_events
    WHERE lower(status) NOT IN (
        'pending', 'queued', 'extracting', 'transforming', 'loading', 'retrying', 'clustering',
        'generating_ai', 'completed', 'failed', 'cancelled'
    )
    UNION ALL
    SELECT *, 'after_terminal' FROM ordered_events WHERE is_after_end
    UNION ALL
    SELECT *, 'completed_with_errors' FROM ordered_events
    WHERE lower(status) = 'completed'
        AND event_id IN (SELECT event_id FROM job_state_timeline WHERE errors > 0)
)
SELECT job_id, violation, count(*) AS event_count, arg_min(event_id, step) AS first_event_id
FROM offences
GROUP BY job_id, violation
