-- uses: cluster_layer
SELECT
    layer_id, feature_id AS old_feature_id, NULL::VARCHAR AS cluster_key,
    feature_index, geometry, properties
FROM map_features
WHERE layer_id IS DISTINCT FROM (FROM cluster_layer)
UNION ALL
SELECT
    (FROM cluster_layer), NULL, cluster_key,
    row_number() OVER (ORDER BY cluster_key) - 1, geometria, to_json(shown)::VARCHAR
FROM stored_clusters
JOIN (SELECT * EXCLUDE (geometria) FROM stored_clusters) AS shown USING (cluster_key)
WHERE geometria IS NOT NULL AND (FROM cluster_layer) IS NOT NULL
