-- uses: job_state_timeline
WITH starts AS (
    SELECT job_id, step, ts, lower(status) AS stage
    FROM job_state_timeline
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY job_id ORDER BY step)
), spells AS (
    SELECT stage, epoch_us(lead(ts) OVER (PARTITION BY job_id ORDER BY step) - ts) / 1e6 AS seconds
    FROM starts
)
SELECT
    stage AS status,
    count(seconds) AS ended,
    count(*) - ended AS unended,
    sum(seconds) AS total_seconds,
    median(seconds) AS median_seconds,
    max(seconds) AS max_seconds
FROM spells
GROUP BY stage
