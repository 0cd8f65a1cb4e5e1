-- uses: ordered_events, job_state_timeline
WITH last_events AS (
    SELECT
        event_id,
        first_create,
        regexp_extract(
            updated_at,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-]\d\d:\d\d))?$',
            ['clock', 'zone']
        ) AS sent,
        coalesce(
            try_cast(sent['clock'] AS TIMESTAMP)
                - if(sent['zone'] = '', '00:00', ltrim(sent['zone'], '+'))::INTERVAL,
            ts
        ) AS heard_at
    FROM ordered_events
    WHERE next_ts IS NULL
)
SELECT
    job_id, state.status, state.message, state.total_records, state.processed_records, state.errors,
    coalesce(created_at, first_create) AS created_at,
    heard_at AS updated_at,
    if(state.status IN ('completed', 'failed', 'cancelled'), heard_at, NULL) AS completed_at
FROM job_state_timeline AS state
JOIN last_events USING (event_id)
LEFT JOIN job_executions USING (job_id)
UNION ALL
FROM job_executions ANTI JOIN job_events USING (job_id)
