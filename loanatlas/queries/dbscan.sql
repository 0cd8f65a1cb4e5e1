-- The textbook algorithm over all pairs of neighbours. The statement that includes this one
-- defines "points", in which each value of "space" is clustered on its own.
WITH RECURSIVE neighbours AS (
    SELECT a.space, a.dpi, b.dpi AS other, a.min_points
    FROM points AS a JOIN points AS b ON a.space = b.space
    WHERE abs(a.latitud - b.latitud) < a.radius_m / 1e5
        AND 2 * 6371000 * asin(sqrt(
            sin(radians(b.latitud - a.latitud) / 2) ** 2
            + cos(radians(a.latitud)) * cos(radians(b.latitud))
                * sin(radians(b.longitud - a.longitud) / 2) ** 2
        )) <= a.radius_m
), cores AS (
    SELECT space, dpi FROM neighbours GROUP BY space, dpi, min_points HAVING count(*) >= min_points
), links AS (
    FROM neighbours
    SEMI JOIN cores USING (space, dpi)
    SEMI JOIN (SELECT space, dpi AS other FROM cores) USING (space, other)
), reached AS (
    SELECT space, dpi, dpi AS seed FROM links GROUP BY space, dpi HAVING dpi = min(other)
    UNION
    SELECT space, other, seed FROM reached JOIN links USING (space, dpi)
), seeds AS (
    SELECT space, dpi AS other, min(seed) AS seed FROM reached GROUP BY ALL
), labels AS (
    SELECT space, dpi, count(*) AS neighbours, min(seed) AS seed
    FROM neighbours LEFT JOIN seeds USING (space, other)
    GROUP BY space, dpi
)
SELECT
    *,
    CASE WHEN neighbours >= min_points THEN 'core' WHEN seed IS NULL THEN 'noise' ELSE 'border' END
        AS role,
    if(seed IS NULL, 0, dense_rank() OVER (PARTITION BY space ORDER BY seed NULLS LAST)) - 1
        AS cluster_id
FROM points JOIN labels USING (space, dpi)
