-- uses: latest_replies
WITH resumed AS (
    SELECT cluster_key, coalesce(stored.insights, '') = '' AS was_pending, CASE
        WHEN NOT was_pending THEN [stored.insights, stored.acciones_recomendadas]
        WHEN reply_id IS NULL THEN ['', '']
        ELSE [reply.insights, reply.acciones_recomendadas]
    END AS texts
    FROM stored_clusters AS stored LEFT JOIN latest_replies AS reply USING (cluster_key)
)
SELECT
    cluster_key,
    texts[1] AS insights,
    texts[2] AS acciones_recomendadas,
    was_pending,
    coalesce(insights, '') = '' AS still_pending
FROM resumed
