-- uses: valuation_ratios
SELECT year, quarter,
       row_number() OVER (
           PARTITION BY year, quarter ORDER BY earnings_yield DESC, stock
       )::INT AS place,
       stock, cnpj, earnings_yield, price_to_book
FROM (
    SELECT * FROM valuation_ratios
    WHERE earnings_yield > 0 AND price_to_book IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, quarter, cnpj ORDER BY earnings_yield DESC, stock
    ) = 1
)
QUALIFY place <= 10
