-- uses: credit_refresh, branch_sites
SELECT
    fecha,
    latitud,
    longitud,
    count(*) AS clientes,
    count(DISTINCT cod_promotor) AS promoters,
    sum(capital_concedido) AS capital_total,
    EXISTS (
        FROM branch_sites AS branch
        WHERE 2 * 6371000 * asin(sqrt(
            sin(radians(branch.latitud - client.latitud) / 2) ** 2
            + cos(radians(client.latitud)) * cos(radians(branch.latitud))
                * sin(radians(branch.longitud - client.longitud) / 2) ** 2
        )) <= 100
    ) AS at_branch
FROM credit_refresh AS client
WHERE tiene_coordenadas
GROUP BY fecha, latitud, longitud
HAVING clientes >= 8
