-- uses: sector_points
WITH settings AS (
    FROM unnest([50, 100, 150]) AS radii(radius_m), unnest([5, 8, 12]) AS sizes(min_points)
), points AS (
    SELECT *, concat_ws('/', gforms, radius_m, min_points) AS space FROM sector_points, settings
), labelled AS (
    -- include: dbscan
), sized AS (
    SELECT *, count(*) FILTER (role = 'core') OVER (PARTITION BY space, seed) AS cores FROM labelled
)
SELECT
    radius_m,
    min_points,
    count(*) FILTER (dpi = seed) AS clusters,
    count(*) FILTER (role = 'core') AS core_points,
    count(*) FILTER (role = 'border') AS border_points,
    count(*) FILTER (role = 'noise') AS noise_points,
    coalesce(max(cores), 0) AS largest_core
FROM settings LEFT JOIN sized USING (radius_m, min_points)
GROUP BY radius_m, min_points
