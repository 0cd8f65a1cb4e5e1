-- uses: source_vertices
WITH merged AS (
    SELECT origin, gforms, id_sector, lon, lat, x, y
    FROM source_vertices
    WHERE usable
    QUALIFY [lon, lat] IS DISTINCT FROM
        lag([lon, lat]) OVER (PARTITION BY origin, gforms ORDER BY id_sector, lon, lat)
), numbered AS (
    SELECT
        *,
        row_number() OVER drawn AS i,
        count(*) OVER whole AS positions,
        positions > 1 AND first([lon, lat]) OVER whole = last([lon, lat]) OVER whole AS was_closed
    FROM merged
    WINDOW drawn AS (PARTITION BY origin, gforms ORDER BY id_sector, lon, lat),
        whole AS (drawn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT
    origin, gforms, i, was_closed, positions - was_closed::INT AS n, lon, lat, x, y,
    coalesce(lead(x) OVER ring, first(x) OVER ring) - x AS dx,
    coalesce(lead(y) OVER ring, first(y) OVER ring) - y AS dy
FROM numbered
WHERE i <= n
WINDOW ring AS (PARTITION BY origin, gforms ORDER BY i)
