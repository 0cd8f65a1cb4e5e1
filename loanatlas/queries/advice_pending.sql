SELECT cluster_key, gforms, promotor, categoria, nivel_impacto
FROM stored_clusters
WHERE coalesce(insights, '') = ''
