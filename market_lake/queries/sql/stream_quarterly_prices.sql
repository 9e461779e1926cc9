SELECT stock, (quarter(trade_date) % 4 + 1)::INT AS quarter,
       (year(trade_date) + quarter(trade_date) // 4)::INT AS year,
       count(*) AS bars, median(adjusted_close) AS price
FROM (SELECT DISTINCT * FROM price_bars WHERE trade_date >= DATE '2010-01-01')
GROUP BY ALL
