SELECT * REPLACE (
    nullif(latitud, 'NaN') AS latitud,
    nullif(longitud, 'NaN') AS longitud,
    nullif(capital_concedido, 'NaN') AS capital_concedido,
    nullif(mora, 'NaN') AS mora
)
FROM monthly_credits
WHERE fecha_proceso = (SELECT max(fecha_proceso) FROM monthly_credits)
