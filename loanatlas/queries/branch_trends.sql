-- uses: credit_backfill
WITH rates AS (
    SELECT
        cod_sucursal,
        fecha,
        12 * year(fecha) + month(fecha) AS place,
        count(*) AS clientes,
        coalesce(sum(mora) / nullif(sum(capital_concedido), 0), 0) AS rate
    FROM credit_backfill
    WHERE cod_sucursal IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, if(lag(place) OVER branch = place - 1, rate - lag(rate) OVER branch, NULL) AS change
    FROM rates
    WINDOW branch AS (PARTITION BY cod_sucursal ORDER BY place)
), trends AS (
    SELECT
        *,
        if(count(*) OVER quarter > 1, regr_slope(rate, place) OVER quarter, 0) AS slope,
        max(abs(change)) OVER (branch RANGE 1 PRECEDING) AS largest_change
    FROM changes
    WINDOW branch AS (PARTITION BY cod_sucursal ORDER BY place),
        quarter AS (branch RANGE 2 PRECEDING)
)
SELECT
    cod_sucursal,
    fecha,
    clientes,
    if(rate <= 1e-9, 0, rate) AS tasa_mora,
    if(abs(change) <= 1e-9, 0, change) AS cambio,
    if(abs(slope) <= 1e-9, 0, slope) AS tendencia_mora,
    (round(largest_change, 12) > 0.10) IS TRUE AS flag_volatil
FROM trends
