-- uses: accepted_loans
SELECT extract_row, dpi, capital_concedido, mora, tasa_mora, es_moroso, es_castigado
FROM accepted_loans
WHERE capital_concedido <= 100000
