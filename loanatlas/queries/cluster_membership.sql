-- uses: cluster_members
SELECT gforms, cluster_id, fecha, dpi, role, mora, capital_concedido, kpi FROM cluster_members
