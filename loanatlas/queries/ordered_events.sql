SELECT
    *,
    row_number() OVER job AS step,
    lead(ts) OVER job AS next_ts,
    last(status IGNORE NULLS) OVER job AS last_status,
    last(nullif(message, '') IGNORE NULLS) OVER job AS last_message,
    last(progress IGNORE NULLS) OVER job AS last_progress,
    last(total_records IGNORE NULLS) OVER job AS last_total,
    last(processed_records IGNORE NULLS) OVER job AS last_processed,
    last(errors IGNORE NULLS) OVER job AS last_errors,
    (lower(status) IN ('completed', 'failed', 'cancelled')) IS TRUE AS is_terminal,
    sum(is_terminal::INT) OVER job > is_terminal::INT AS is_after_end,
    min(ts) FILTER (kind = 'create') OVER (PARTITION BY job_id) AS first_create
FROM (SELECT DISTINCT * FROM job_events)
WINDOW job AS (PARTITION BY job_id ORDER BY ts, event_id)
