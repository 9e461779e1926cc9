-- uses: counted_returns
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY trade_date) AS index_level
FROM (
    SELECT trade_date, count(*) AS tickers, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners, avg(daily_return) AS market_return
    FROM counted_returns
    GROUP BY trade_date
)
