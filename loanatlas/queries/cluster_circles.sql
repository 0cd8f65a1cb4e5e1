-- uses: cluster_month_metrics
SELECT
    gforms,
    cluster_id,
    centroid_lat,
    centroid_lon,
    99.9::DOUBLE AS radio_metros,
    centroid_lon - 9e-4 AS min_lon,
    centroid_lon + 9e-4 AS max_lon,
    centroid_lat - 9e-4 AS min_lat,
    centroid_lat + 9e-4 AS max_lat,
    'POLYGON ((' || array_to_string([
        round_even((centroid_lon + 9e-4 * cos(corner % 64 * pi() / 32)) * 1e12, 0) / 1e12 || ' '
        || round_even((centroid_lat - 9e-4 * sin(corner % 64 * pi() / 32)) * 1e12, 0) / 1e12
        FOR corner IN range(65)
    ], ', ') || '))' AS geometria,
    4326 AS srid
FROM cluster_month_metrics
QUALIFY mes = min(mes) OVER (PARTITION BY gforms, cluster_id)
