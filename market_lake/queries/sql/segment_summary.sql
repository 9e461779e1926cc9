-- uses: valuation_ratios
SELECT year, quarter, grouping(segmento) = 1 AS all_segments, segmento, count(*) AS tickers,
       count(DISTINCT cnpj) AS companies, count(*) FILTER (earnings_yield < 0) AS loss_tickers,
       median(price_to_earnings) AS median_price_to_earnings,
       median(price_to_book) AS median_price_to_book
FROM valuation_ratios
GROUP BY GROUPING SETS ((year, quarter, segmento), (year, quarter))
