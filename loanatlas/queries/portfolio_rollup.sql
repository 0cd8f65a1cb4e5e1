-- uses: assigned_clients, sector_polygons
SELECT
    fecha,
    ['total', 'distrito', 'region', 'sucursal', 'sector'][depth + 1] AS tier,
    if(depth >= 1, sectors.cod_distrito, NULL) AS cod_distrito,
    if(depth >= 2, sectors.cod_region, NULL) AS cod_region,
    if(depth >= 3, sectors.cod_sucursal, NULL) AS cod_sucursal,
    if(depth >= 4, gforms, NULL) AS gforms,
    count(*) AS clientes,
    count(*) FILTER (kpi IN ('MORA1_30D', 'Mora31_60D', 'Mora61_90D')) AS morosos,
    sum(mora) AS mora_total,
    sum(capital_concedido) AS capital_total,
    coalesce(sum(mora) / nullif(sum(capital_concedido), 0), 0) AS tasa_mora
FROM assigned_clients LEFT JOIN sector_polygons AS sectors USING (gforms), range(5) AS tiers(depth)
GROUP BY ALL
