-- uses: last_month_metrics
SELECT
    gforms,
    cluster_id,
    CASE
        WHEN mora1_30 + mora31_60 + mora61_90 >= 1
            AND (round(tasa_mora, 12) > 0.10 OR round(mora_total, 7) > 10000) THEN 'MORA'
        WHEN castigado > 3 OR (castigado = 3 AND castigado > 0.10 * clientes) THEN 'CASTIGOS'
        WHEN colocacion > 5 OR (colocacion = 5 AND colocacion > 0.15 * clientes) THEN 'COLOCACION'
        ELSE 'SANO'
    END AS categoria,
    CASE
        WHEN categoria = 'MORA' AND round(tasa_mora, 12) > 0.30 THEN 'CRITICO'
        WHEN categoria = 'MORA' AND round(tasa_mora, 12) > 0.20 THEN 'ALTO'
        WHEN categoria = 'CASTIGOS' AND castigado > 20 THEN 'CRITICO'
        WHEN categoria = 'CASTIGOS' AND castigado > 10 THEN 'ALTO'
        WHEN categoria IN ('MORA', 'CASTIGOS') THEN 'MEDIO'
        WHEN categoria = 'SANO' THEN 'BAJO'
        WHEN colocacion > 0.15 * clientes THEN 'OPORTUNIDAD ALTA'
        WHEN colocacion > 0.08 * clientes THEN 'OPORTUNIDAD'
        ELSE 'CRECIMIENTO'
    END AS nivel_impacto
FROM last_month_metrics
