-- uses: accepted_loans
SELECT
    dpi,
    arg_min(latitud, extract_row) AS latitud,
    arg_min(longitud, extract_row) AS longitud,
    sum(capital_concedido) AS capital_concedido,
    sum(mora) AS mora,
    sum(coalesce(sana, 0))::BIGINT AS sana,
    sum(coalesce(colocacion, 0))::BIGINT AS colocacion,
    sum(coalesce(mora1_30d, 0))::BIGINT AS mora1_30d,
    sum(coalesce(mora31_60d, 0))::BIGINT AS mora31_60d,
    sum(coalesce(mora61_90d, 0))::BIGINT AS mora61_90d,
    sum(coalesce(mora91d_mas, 0))::BIGINT AS mora91d_mas,
    sum(coalesce(castigados, 0))::BIGINT AS castigados,
    avg(tasa_mora) AS tasa_mora,
    max(es_moroso) AS es_moroso,
    max(es_castigado) AS es_castigado
FROM accepted_loans
GROUP BY dpi
