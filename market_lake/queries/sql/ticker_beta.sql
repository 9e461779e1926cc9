-- uses: counted_returns, market_index
SELECT stock, year(trade_date)::INT AS year, count(*) AS observations,
       stddev_samp(daily_return) * sqrt(252) AS volatility,
       CASE WHEN count(DISTINCT market_return) > 1
            THEN regr_slope(daily_return, market_return) END AS beta,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT daily_return) > 1
            THEN corr(daily_return, market_return) END AS correlation
FROM counted_returns JOIN market_index USING (trade_date)
GROUP BY stock, year(trade_date)
HAVING count(*) >= 30
