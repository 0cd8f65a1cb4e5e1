-- uses: cluster_members
SELECT
    gforms,
    cluster_id,
    mes,
    count(*) AS clientes,
    sum(mora) AS mora_total,
    sum(capital_concedido) AS capital_total,
    coalesce(sum(mora) / nullif(sum(capital_concedido), 0), 0) AS tasa_mora,
    sum(round(latitud * 1e5)) / clientes / 1e5 AS centroid_lat,
    sum(round(longitud * 1e5)) / clientes / 1e5 AS centroid_lon,
    count(*) FILTER (kpi = 'Sana') AS sana,
    count(*) FILTER (kpi = 'Colocación') AS colocacion,
    count(*) FILTER (kpi = 'MORA1_30D') AS mora1_30,
    count(*) FILTER (kpi = 'Mora31_60D') AS mora31_60,
    count(*) FILTER (kpi = 'Mora61_90D') AS mora61_90,
    count(*) FILTER (kpi = 'Castigado') AS castigado
FROM cluster_members
GROUP BY gforms, cluster_id, mes
