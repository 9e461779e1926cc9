-- uses: market_panel
SELECT stock, year, quarter, cnpj, segmento, price,
       CASE WHEN price > 0 AND total_stocks > 0 THEN price * total_stocks END AS market_cap,
       4 * lucro / market_cap AS earnings_yield,
       CASE WHEN lucro > 0 THEN market_cap / (4 * lucro) END AS price_to_earnings,
       CASE WHEN receita > 0 THEN market_cap / (4 * receita) END AS price_to_sales,
       CASE WHEN patrimonio_liquido > 0 THEN market_cap / patrimonio_liquido END AS price_to_book
FROM market_panel
QUALIFY row_number() OVER (
    PARTITION BY stock, year, quarter
    ORDER BY dt_refer DESC, cd_cvm DESC NULLS LAST, cnpj, segmento NULLS LAST
) = 1
