-- Everything in advice_prompts but the wording of the prompt.
WITH figures AS (
    SELECT
        cluster_key,
        categoria,
        flag_volatil,
        coalesce(nullif(COLUMNS('^(tendencia|capital_total|tasa_mora)_.*'), 'NaN'), 0) AS "\0",
        coalesce(COLUMNS('^mora\d.*'), 0) AS "\0"
    FROM stored_clusters
)
SELECT
    cluster_key,
    if(categoria IN ('MORA', 'CASTIGOS', 'COLOCACION'), categoria, 'SANO') AS strategy,
    CASE
        WHEN flag_volatil THEN 'VOLATIL'
        WHEN tendencia_mora > 0.001 THEN 'CRECIENTE'
        WHEN tendencia_mora < -0.001 THEN 'DECRECIENTE'
        ELSE 'ESTABLE'
    END AS mora_trend,
    ['DECRECIENTE', 'ESTABLE', 'CRECIENTE'][sign(tendencia_capital) + 2] AS capital_trend,
    mora1_30_m3 + mora31_60_m3 + mora61_90_m3 AS morosos,
    format(
        'Q{:,} → Q{:,} → Q{:,}',
        round_even(capital_total_m1, 0)::BIGINT,
        round_even(capital_total_m2, 0)::BIGINT,
        round_even(capital_total_m3, 0)::BIGINT
    ) AS capital_path,
    format(
        '{:.1f}% → {:.1f}% → {:.1f}%',
        round_even(tasa_mora_m1 * 1000, 0) / 10,
        round_even(tasa_mora_m2 * 1000, 0) / 10,
        round_even(tasa_mora_m3 * 1000, 0) / 10
    ) AS mora_path
FROM figures
