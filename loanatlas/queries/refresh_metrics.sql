-- uses: cleaned_loans, credit_refresh
WITH different AS (
    SELECT DISTINCT * EXCLUDE (extract_row) FROM cleaned_loans WHERE dpi != ''
), counts AS (
    SELECT
        closing,
        (SELECT count(*) FROM cleaned_loans WHERE fecha = closing) AS extracted,
        (SELECT count(*) FROM cleaned_loans WHERE fecha = closing AND dpi != '') AS identified,
        (SELECT count(*) FROM different WHERE fecha = closing) AS loans,
        (SELECT count(*) FROM credit_refresh WHERE fecha = closing) AS loaded,
        (SELECT count(*) FROM credit_refresh WHERE fecha = closing AND tiene_coordenadas) AS located
    FROM unnest(['2025-11-30', '2025-12-31', '2026-01-31']::DATE[]) AS closings(closing)
)
SELECT
    closing AS fecha,
    extracted AS records_extracted,
    extracted - identified AS without_dpi,
    identified - loans AS repeated,
    loans - loaded AS merged,
    extracted - loaded AS records_dropped,
    loaded AS records_loaded,
    located AS with_coordinates,
    loaded - located AS without_coordinates
FROM counts
