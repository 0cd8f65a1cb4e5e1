-- uses: credit_backfill
SELECT
    cohort,
    fecha,
    count(*) AS cohort_size,
    count(history.dpi) FILTER (kpi IS DISTINCT FROM 'EXCLIENTE') AS active,
    count(*) FILTER (kpi IN ('MORA1_30D', 'Mora31_60D', 'Mora61_90D')) AS morosos,
    count(*) FILTER (kpi = 'Castigado') AS castigados,
    active / cohort_size AS retention
FROM (SELECT dpi, min(fecha) AS cohort FROM credit_backfill GROUP BY dpi)
JOIN (SELECT DISTINCT fecha FROM credit_backfill) ON fecha >= cohort
LEFT JOIN credit_backfill AS history USING (dpi, fecha)
GROUP BY cohort, fecha
