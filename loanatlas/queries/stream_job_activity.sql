SELECT
    date_trunc('hour', ts) AS hour_start,
    count(*) AS event_count,
    count(DISTINCT job_id) AS jobs,
    count(*) FILTER (kind = 'create') AS created,
    count(*) FILTER (lower(status) = 'completed') AS completed,
    count(*) FILTER (lower(status) = 'failed') AS failed,
    count(*) FILTER (lower(status) = 'retrying') AS retrying
FROM (SELECT DISTINCT * FROM job_events)
GROUP BY hour_start
