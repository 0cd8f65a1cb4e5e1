-- uses: credit_refresh
SELECT * FROM credit_refresh WHERE fecha = '2026-01-31' AND tiene_coordenadas
