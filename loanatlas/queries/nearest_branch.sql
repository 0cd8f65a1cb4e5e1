-- uses: located_clients, branch_sites
WITH tied AS (
    SELECT
        dpi,
        client.cod_sucursal AS own,
        branch.cod_sucursal AS code,
        2 * 6371000 * asin(sqrt(
            sin(radians(branch.latitud - client.latitud) / 2) ** 2
            + cos(radians(client.latitud)) * cos(radians(branch.latitud))
                * sin(radians(branch.longitud - client.longitud) / 2) ** 2
        )) AS metres
    FROM located_clients AS client LEFT JOIN branch_sites AS branch ON true
    QUALIFY (metres <= min(metres) OVER (PARTITION BY dpi) + 1e-6) IS NOT FALSE
)
SELECT
    dpi,
    min(code) AS nearest_sucursal,
    min(metres) AS distance_m,
    (min(code) = own) IS TRUE AS is_own
FROM tied
GROUP BY dpi, own
