-- uses: latest_replies
SELECT
    cluster_key,
    reply_id,
    if(reply_id IS NULL, stored.insights, reply.insights) AS insights,
    if(reply_id IS NULL, stored.acciones_recomendadas, reply.acciones_recomendadas)
        AS acciones_recomendadas
FROM stored_clusters AS stored LEFT JOIN latest_replies AS reply USING (cluster_key)
