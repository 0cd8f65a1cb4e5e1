-- uses: refresh_metrics, assigned_clients, client_clusters, cluster_layer
WITH refresh AS (
    SELECT sum(COLUMNS('^records_|^with_coordinates$'))::BIGINT FROM refresh_metrics
), analysis AS (
    SELECT
        (SELECT count(gforms) FROM assigned_clients) AS rows_assigned,
        count(DISTINCT (gforms, cluster_id)) AS clusters,
        count(DISTINCT gforms) AS sectors,
        if((FROM cluster_layer) IS NULL, 0, clusters) AS features
    FROM client_clusters
    WHERE cluster_id >= 0
)
SELECT 'credit_refresh' AS job, * FROM (UNPIVOT refresh ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL
SELECT 'cluster_analysis', * FROM (UNPIVOT analysis ON COLUMNS(*) INTO NAME metric VALUE value)
