-- uses: sector_points
WITH points AS (
    SELECT *, gforms AS space, 100 AS radius_m, 8 AS min_points FROM sector_points
)
SELECT * FROM (
    -- include: dbscan
)
