-- uses: cluster_categories, last_month_metrics, sector_polygons
SELECT
    cod_sucursal,
    row_number() OVER (
        PARTITION BY cod_sucursal
        ORDER BY
            list_position(
                ['CRITICO', 'ALTO', 'MEDIO', 'OPORTUNIDAD ALTA', 'OPORTUNIDAD', 'CRECIMIENTO'],
                nivel_impacto
            ),
            round_even(mora_total, 2) DESC, gforms, cluster_id
    )::INT AS place,
    gforms, cluster_id, categoria, nivel_impacto, clientes,
    round_even(mora_total, 2) AS mora_total
FROM cluster_categories
JOIN last_month_metrics USING (gforms, cluster_id)
JOIN sector_polygons USING (gforms)
WHERE categoria != 'SANO'
QUALIFY place <= 5
