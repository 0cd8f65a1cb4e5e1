-- uses: cluster_members, credit_refresh
WITH members AS (
    SELECT
        gforms, cluster_id, dpi,
        min(mes) < 'm3' AS early,
        max(mes) = 'm3' AS late,
        dpi IN (SELECT dpi FROM credit_refresh WHERE fecha = '2026-01-31') AS still_client
    FROM cluster_members
    GROUP BY gforms, cluster_id, dpi
)
SELECT
    gforms,
    cluster_id,
    count(*) FILTER (early) AS earlier,
    count(*) FILTER (early AND late) AS retained,
    count(*) FILTER (early AND NOT late AND still_client) AS elsewhere,
    count(*) FILTER (early AND NOT late AND NOT still_client) AS lost,
    count(*) FILTER (late AND NOT early) AS joined,
    retained / nullif(earlier, 0) AS retention
FROM members
GROUP BY gforms, cluster_id
