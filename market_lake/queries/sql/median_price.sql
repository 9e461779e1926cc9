SELECT stock, quarter(trade_date)::INT AS quarter, year(trade_date)::INT AS year,
       median(adjusted_close) AS price
FROM (SELECT DISTINCT * FROM price_bars)
GROUP BY ALL
