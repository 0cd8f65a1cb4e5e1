-- uses: assigned_clients, client_clusters, cluster_categories
WITH late AS (
    SELECT
        gforms, dpi, tel_principal,
        list_position(['Mora61_90D', 'Mora31_60D', 'MORA1_30D'], kpi) AS urgency,
        round_even(mora, 2) AS mora,
        if(route = 'polygon', cluster_id, -1) AS cluster_id
    FROM assigned_clients LEFT JOIN client_clusters USING (gforms, dpi)
    WHERE fecha = '2026-01-31' AND route != 'none' AND urgency > 0
)
SELECT
    gforms,
    row_number() OVER (
        PARTITION BY gforms ORDER BY urgency, categoria IS DISTINCT FROM 'MORA', mora DESC, dpi
    ) AS visit_order,
    dpi, urgency, mora, tel_principal, cluster_id, categoria
FROM late LEFT JOIN cluster_categories USING (gforms, cluster_id)
