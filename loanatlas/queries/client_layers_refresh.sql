-- uses: shown_clients
WITH layers AS (
    SELECT layer_name, min(layer_id) AS layer_id FROM map_layers GROUP BY layer_name
)
SELECT
    layer_name,
    layer_id,
    row_number() OVER (PARTITION BY layer_id ORDER BY fecha, dpi) - 1 AS feature_index,
    fecha, dpi, kpi, latitud, longitud,
    'POINT (' || longitud || ' ' || latitud || ')' AS geometry,
    json_object(
        'fecha', fecha, 'dpi', dpi, 'latitud', latitud, 'longitud', longitud,
        'mora', round(mora, 8), 'capital_concedido', round(capital_concedido, 8), 'kpi', kpi
    )::VARCHAR AS properties
FROM shown_clients JOIN layers USING (layer_name)
