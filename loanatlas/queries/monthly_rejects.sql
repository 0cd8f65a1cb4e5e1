-- uses: latest_month
SELECT extract_row, dpi, CASE
    WHEN latitud IS NULL OR longitud IS NULL OR capital_concedido IS NULL THEN 'missing_value'
    WHEN coalesce(sana, colocacion, mora1_30d, mora31_60d, mora61_90d, mora91d_mas, castigados)
        IS NULL THEN 'no_status'
    WHEN latitud NOT BETWEEN 13.7 AND 17.8 OR longitud NOT BETWEEN -92.3 AND -88.2
        THEN 'outside_country'
    WHEN dpi IS NULL THEN 'no_dpi'
END AS reason
FROM latest_month
WHERE reason IS NOT NULL
