-- uses: valuation_ratios, quarterly_prices
SELECT v.year, v.quarter, quintile, count(*) AS tickers,
       count(sold.price / bought.price) AS priced_tickers,
       avg(sold.price / bought.price - 1) AS mean_return
FROM (
    SELECT *,
           (5 * (row_number() OVER (PARTITION BY year, quarter ORDER BY earnings_yield, stock) - 1)
            // count(*) OVER (PARTITION BY year, quarter) + 1)::INT AS quintile
    FROM valuation_ratios
    WHERE earnings_yield IS NOT NULL
) v
LEFT JOIN quarterly_prices bought
       ON bought.stock = v.stock AND bought.price > 0
      AND bought.year * 4 + bought.quarter = v.year * 4 + v.quarter + 2
LEFT JOIN quarterly_prices sold
       ON sold.stock = v.stock AND sold.price > 0
      AND sold.year * 4 + sold.quarter = v.year * 4 + v.quarter + 3
GROUP BY ALL
