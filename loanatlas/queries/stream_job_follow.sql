-- uses: ordered_events
SELECT event_id, job_id, step, ts, status, message, is_terminal
FROM ordered_events
WHERE NOT is_after_end
