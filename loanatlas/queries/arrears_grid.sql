-- uses: credit_refresh
SELECT
    fecha,
    cell_size,
    floor(round(latitud * 1e5) / cell_size)::BIGINT AS cell_y,
    floor(round(longitud * 1e5) / cell_size)::BIGINT AS cell_x,
    count(*) AS clientes,
    count(*) FILTER (kpi IN ('MORA1_30D', 'Mora31_60D', 'Mora61_90D')) AS morosos,
    sum(mora) AS mora_total,
    sum(capital_concedido) AS capital_total,
    coalesce(sum(mora) / nullif(sum(capital_concedido), 0), 0) AS tasa_mora
FROM credit_refresh, unnest([100, 1000, 10000]) AS sizes(cell_size)
WHERE tiene_coordenadas
GROUP BY ALL
