-- uses: ordered_events
SELECT
    job_id, last_status AS status, last_message AS message,
    ts AS last_ts, ts + INTERVAL 168 HOUR AS expires_at
FROM ordered_events
WHERE next_ts IS NULL AND expires_at > (SELECT max(ts) FROM job_events)
