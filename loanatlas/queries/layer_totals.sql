SELECT
    layer_id,
    layer_name,
    layers.layer_id IS NOT NULL AS is_known,
    layers.total_features AS recorded_total,
    count(feature_id) AS total_features,
    count(feature_id) - count(geometry) AS without_geometry,
    is_known AND recorded_total IS DISTINCT FROM count(feature_id) AS was_stale
FROM map_layers AS layers FULL JOIN map_features USING (layer_id)
GROUP BY layer_id, layer_name, is_known, recorded_total
