-- uses: credit_backfill
WITH located AS (FROM credit_backfill WHERE tiene_coordenadas)
SELECT
    now.dpi,
    now.fecha,
    previous.fecha AS previous_fecha,
    2 * 6371000 * asin(sqrt(
        sin(radians(now.latitud - previous.latitud) / 2) ** 2
        + cos(radians(previous.latitud)) * cos(radians(now.latitud))
            * sin(radians(now.longitud - previous.longitud) / 2) ** 2
    )) AS distance_m,
    now.cod_promotor IS DISTINCT FROM previous.cod_promotor AS promoter_changed
FROM located AS now
ASOF JOIN located AS previous ON now.dpi = previous.dpi AND now.fecha > previous.fecha
WHERE distance_m > 100
