-- uses: cluster_month_metrics
WITH placed AS (
    SELECT *, dense_rank() OVER (ORDER BY mes) AS place FROM cluster_month_metrics
), span AS (
    SELECT max(place) > 1 AS several, max(mes) = 'm3' AS has_last FROM placed
), trends AS (
    SELECT
        now.gforms,
        now.cluster_id,
        if(count(*) > 1, regr_slope(now.tasa_mora, now.place), 0) AS rate_slope,
        if(count(*) > 1, regr_slope(now.capital_total, now.place), 0) AS capital_slope,
        avg(abs(now.tasa_mora - previous.tasa_mora)) AS mean_change,
        max(abs(now.tasa_mora - previous.tasa_mora)) AS largest_change,
        coalesce(
            max(now.clientes) FILTER (now.mes = 'm3') / avg(now.clientes) FILTER (now.mes < 'm3'), 0
        ) AS kept
    FROM placed AS now
    LEFT JOIN placed AS previous ON previous.place = now.place - 1
        AND previous.gforms = now.gforms AND previous.cluster_id = now.cluster_id
    GROUP BY now.gforms, now.cluster_id
)
SELECT
    gforms,
    cluster_id,
    if(abs(rate_slope) <= 1e-9, 0, rate_slope) AS tendencia_mora,
    if(abs(capital_slope) <= 1e-9, 0, capital_slope) AS tendencia_capital,
    if(NOT several OR mean_change <= 1e-9, 0, mean_change) AS tasa_cambio_mora_mensual,
    (round(largest_change, 12) > 0.10) IS TRUE AS flag_volatil,
    if(NOT several OR largest_change <= 1e-9, 0, largest_change) AS cambio_maximo_mora,
    least(kept, 1) AS tasa_retencion,
    if(several AND has_last, 1 - tasa_retencion, 0) AS tasa_churn
FROM trends, span
