WITH typed AS (
    UNPIVOT (SELECT extract_row, latitud, longitud FROM credit_snapshots)
    ON latitud, longitud INTO NAME axis VALUE raw
), trimmed AS (
    SELECT *, regexp_replace(
        replace(regexp_replace(raw, '["'']', '', 'g'), ',', '.'),
        '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
    ) AS digits
    FROM typed
), numbers AS (
    SELECT
        extract_row,
        axis,
        try_cast(digits AS DECIMAL(30, 22)) * 100000 AS steps,
        CASE
            WHEN steps IS NULL THEN try_cast(digits AS DOUBLE)
            WHEN abs(steps - trunc(steps)) = 0.5 AND trunc(steps) % 2 = 0 THEN trunc(steps) / 1e5
            ELSE round(steps) / 1e5
        END AS degrees
    FROM trimmed
    WHERE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(digits AS DOUBLE))
), positions AS (
    SELECT
        extract_row,
        max(degrees) FILTER (axis = 'latitud') AS latitud,
        max(degrees) FILTER (axis = 'longitud') AS longitud
    FROM credit_snapshots LEFT JOIN numbers USING (extract_row)
    GROUP BY extract_row
)
SELECT *, (latitud BETWEEN 13.7 AND 17.8 AND longitud BETWEEN -92.3 AND -88.2) IS TRUE
    AS tiene_coordenadas
FROM positions
