WITH branches AS (
    SELECT
        *,
        (isfinite(latitud) AND isfinite(longitud) AND latitud != 0 AND longitud != 0) IS TRUE
            AS on_map,
        to_json(agencies)::VARCHAR AS record
    FROM agencies
    WHERE tipo = 1
), layer AS (
    SELECT coalesce(min(layer_id) FILTER (layer_name = 'Sucursales'), max(layer_id) + 1, 1) AS id
    FROM map_layers
)
SELECT
    * EXCLUDE (record),
    if(on_map, (FROM layer), NULL) AS layer_id,
    if(on_map, row_number() OVER (PARTITION BY on_map ORDER BY record) - 1, NULL) AS feature_index,
    if(on_map, 'POINT (' || longitud || ' ' || latitud || ')', NULL) AS geometry,
    if(on_map, record, NULL) AS properties
FROM branches
