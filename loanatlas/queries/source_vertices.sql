-- uses: sector_csv_read
-- The vertices of both sector sources, with x and y as exact billionths of a degree.
SELECT
    *,
    (id_sector IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90) IS TRUE AS usable,
    try_cast(round(lon * 1e9) AS HUGEINT) AS x,
    try_cast(round(lat * 1e9) AS HUGEINT) AS y
FROM (
    SELECT 'primary' AS origin, * FROM sector_vertices
    UNION ALL BY NAME
    SELECT 'csv' AS origin, * FROM sector_csv_read
)
WHERE gforms IS NOT NULL
