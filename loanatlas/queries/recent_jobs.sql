-- uses: job_history_upsert
SELECT
    row_number() OVER (ORDER BY history.created_at DESC, job_id)::INT AS place,
    job_id, status, message, total_records, processed_records, errors,
    replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at,
    replace(strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS updated_at,
    replace(strftime(completed_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS completed_at
FROM job_history_upsert AS history
QUALIFY place <= 10
