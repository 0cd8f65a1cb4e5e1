-- uses: cluster_circles, cluster_members, located_clients
WITH inside AS (
    SELECT gforms, cluster_id, dpi, true AS is_inside
    FROM cluster_circles JOIN located_clients
        ON sqrt((longitud - centroid_lon) ** 2 + (latitud - centroid_lat) ** 2) <= 9e-4 + 1e-13
), clients AS (
    FROM inside
    FULL JOIN (
        SELECT gforms, cluster_id, dpi, true AS is_member FROM cluster_members WHERE mes = 'm3'
    ) USING (gforms, cluster_id, dpi)
)
SELECT
    gforms,
    cluster_id,
    count(*) FILTER (is_member AND is_inside) AS members_inside,
    count(is_member) - members_inside AS members_outside,
    count(is_inside) - members_inside AS others_inside
FROM cluster_circles LEFT JOIN clients USING (gforms, cluster_id)
GROUP BY gforms, cluster_id
