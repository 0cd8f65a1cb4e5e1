-- uses: credit_refresh
WITH RECURSIVE clients AS (
    FROM credit_refresh WHERE fecha = '2026-01-31'
), phones AS (
    SELECT dpi, regexp_replace(typed, '[^0-9]', '', 'g') AS phone
    FROM (SELECT dpi, unnest([tel_principal, tel_secundario]) AS typed FROM clients)
    WHERE length(phone) >= 8 AND phone != repeat(phone[1], length(phone))
), links AS (
    SELECT DISTINCT a.dpi, b.dpi AS other FROM phones AS a JOIN phones AS b USING (phone)
), reached AS (
    SELECT dpi, dpi AS start FROM clients
    UNION
    SELECT other, start FROM reached JOIN links USING (dpi)
), groups AS (
    SELECT dpi, min(start) AS group_dpi FROM reached GROUP BY dpi
)
SELECT
    dpi,
    group_dpi,
    count(*) OVER linked AS group_size,
    sum(capital_concedido) OVER linked AS group_capital,
    sum(mora) OVER linked AS group_mora
FROM clients JOIN groups USING (dpi)
WINDOW linked AS (PARTITION BY group_dpi)
