-- uses: cluster_month_metrics, cluster_trends, cluster_categories, cluster_circles, sector_polygons
SELECT
    gforms || '_' || cluster_id AS cluster_key,
    gforms, cluster_id, promotor, sucursal, region, distrito,
    cod_sucursal, cod_region, cod_distrito, nom_sector,
    round_even(round(circles.centroid_lat * 100, 8), 0) / 100 AS centroid_lat,
    round_even(round(circles.centroid_lon * 100, 8), 0) / 100 AS centroid_lon,
    radio_metros, geometria, categoria, nivel_impacto,
    coalesce(m3.mora1_30 + m3.mora31_60 + m3.mora61_90, 0) AS clientes_mora,
    coalesce(m3.sana, 0) AS clientes_sanos,
    coalesce(m3.colocacion, 0) AS clientes_colocacion,
    coalesce(m3.castigado, 0) AS clientes_castigo,
    m1.clientes AS count_m1,
    round_even(round(m1.mora_total * 100, 8), 0) / 100 AS mora_total_m1,
    round_even(round(m1.capital_total * 100, 8), 0) / 100 AS capital_total_m1,
    round_even(round(m1.tasa_mora * 100, 8), 0) / 100 AS tasa_mora_m1,
    m2.clientes AS count_m2,
    round_even(round(m2.mora_total * 100, 8), 0) / 100 AS mora_total_m2,
    round_even(round(m2.capital_total * 100, 8), 0) / 100 AS capital_total_m2,
    round_even(round(m2.tasa_mora * 100, 8), 0) / 100 AS tasa_mora_m2,
    m3.clientes AS count_m3,
    round_even(round(m3.mora_total * 100, 8), 0) / 100 AS mora_total_m3,
    round_even(round(m3.capital_total * 100, 8), 0) / 100 AS capital_total_m3,
    round_even(round(m3.tasa_mora * 100, 8), 0) / 100 AS tasa_mora_m3,
    m3.sana AS sana_m3,
    m3.colocacion AS colocacion_m3,
    m3.mora1_30 AS mora1_30_m3,
    m3.mora31_60 AS mora31_60_m3,
    m3.mora61_90 AS mora61_90_m3,
    m3.castigado AS castigado_m3,
    round_even(round(tendencia_mora * 100, 8), 0) / 100 AS tendencia_mora,
    round_even(round(tendencia_capital * 100, 8), 0) / 100 AS tendencia_capital,
    round_even(round(tasa_cambio_mora_mensual * 100, 8), 0) / 100 AS tasa_cambio_mora_mensual,
    flag_volatil,
    round_even(round(cambio_maximo_mora * 100, 8), 0) / 100 AS cambio_maximo_mora,
    round_even(round(tasa_retencion * 100, 8), 0) / 100 AS tasa_retencion,
    round_even(round(tasa_churn * 100, 8), 0) / 100 AS tasa_churn,
    '' AS insights,
    '' AS acciones_recomendadas,
    DATE '2026-02-10' AS fecha_proceso
FROM cluster_circles AS circles
JOIN cluster_trends USING (gforms, cluster_id)
JOIN cluster_categories USING (gforms, cluster_id)
JOIN sector_polygons USING (gforms)
LEFT JOIN (FROM cluster_month_metrics WHERE mes = 'm1') AS m1 USING (gforms, cluster_id)
LEFT JOIN (FROM cluster_month_metrics WHERE mes = 'm2') AS m2 USING (gforms, cluster_id)
LEFT JOIN (FROM cluster_month_metrics WHERE mes = 'm3') AS m3 USING (gforms, cluster_id)
