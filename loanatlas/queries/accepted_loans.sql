-- uses: latest_month, monthly_rejects
SELECT
    *,
    coalesce(mora / nullif(capital_concedido, 0), 0) AS tasa_mora,
    if(mora > 0, 1, 0) AS es_moroso,
    if(castigados > 0, 1, 0) AS es_castigado
FROM (
    SELECT * REPLACE (
        greatest(mora, 0) AS mora, greatest(capital_concedido, 0) AS capital_concedido
    )
    FROM latest_month ANTI JOIN monthly_rejects USING (extract_row)
)
