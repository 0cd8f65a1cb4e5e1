-- uses: assigned_clients
WITH points AS (
    SELECT
        fecha, gforms, dpi, latitud, longitud,
        concat_ws('/', fecha, gforms) AS space, 100 AS radius_m, 8 AS min_points
    FROM assigned_clients
    WHERE route = 'polygon'
), labelled AS (
    -- include: dbscan
), members AS (
    SELECT *, count(*) OVER (PARTITION BY space, seed) AS size FROM labelled WHERE role != 'noise'
), earlier AS (
    SELECT fecha AS from_fecha, gforms, dpi, cluster_id AS from_cluster, size AS from_size
    FROM members
    WHERE fecha < '2026-01-31'
), later AS (
    SELECT
        fecha - day(fecha)::INT AS from_fecha, gforms, dpi,
        cluster_id AS to_cluster, size AS to_size
    FROM members
    WHERE fecha > '2025-11-30'
), pairs AS (
    SELECT from_fecha, gforms, from_cluster, to_cluster, count(*) AS shared, from_size, to_size
    FROM earlier JOIN later USING (from_fecha, gforms, dpi)
    GROUP BY ALL
)
FROM pairs
UNION
SELECT from_fecha, gforms, from_cluster, NULL, 0, from_size, NULL
FROM earlier ANTI JOIN pairs USING (from_fecha, gforms, from_cluster)
UNION
SELECT from_fecha, gforms, NULL, to_cluster, 0, NULL, to_size
FROM later ANTI JOIN pairs USING (from_fecha, gforms, to_cluster)
