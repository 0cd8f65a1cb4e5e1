-- uses: advice_resume
SELECT
    grouping(categoria) = 1 AS is_total,
    categoria,
    count(*) AS attempted,
    count(*) FILTER (still_pending) AS errors,
    errors / greatest(attempted, 1) AS error_rate,
    CASE WHEN error_rate > 0.5 THEN 'error' WHEN error_rate > 0 THEN 'warning' ELSE 'ok' END
        AS alert
FROM advice_resume JOIN stored_clusters USING (cluster_key)
WHERE was_pending
GROUP BY ROLLUP (categoria)
