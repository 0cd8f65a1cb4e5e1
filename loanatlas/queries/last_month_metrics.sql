-- uses: cluster_month_metrics
SELECT *
FROM (SELECT DISTINCT gforms, cluster_id FROM cluster_month_metrics)
LEFT JOIN (FROM cluster_month_metrics WHERE mes = 'm3') USING (gforms, cluster_id)
