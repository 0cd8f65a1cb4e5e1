-- uses: assigned_clients
WITH points AS (
    SELECT dpi, gforms, latitud, longitud, 0 AS space, 100 AS radius_m, 8 AS min_points
    FROM assigned_clients
    WHERE tiene_coordenadas
    QUALIFY fecha = max(fecha) OVER (PARTITION BY dpi)
), labelled AS (
    -- include: dbscan
)
SELECT
    seed AS first_dpi,
    count(*) AS clientes,
    count(*) FILTER (role = 'core') AS core_points,
    count(DISTINCT gforms) AS sectors,
    count(*) - count(gforms) AS unassigned,
    avg(latitud) AS centroid_lat,
    avg(longitud) AS centroid_lon
FROM labelled
WHERE role != 'noise'
GROUP BY seed
