-- uses: ordered_events
SELECT
    event_id, job_id, lower(coalesce(last_status, 'queued')) AS status,
    ts AS silent_since, next_ts AS resumed_at
FROM ordered_events
WHERE coalesce(next_ts, (SELECT max(ts) FROM job_events)) - ts > INTERVAL 600 SECOND
    AND (lower(last_status) IN ('completed', 'failed', 'cancelled')) IS NOT TRUE
