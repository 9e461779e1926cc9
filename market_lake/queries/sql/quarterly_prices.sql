-- uses: trusted_prices
SELECT stock, (quarter(trade_date) % 4 + 1)::INT AS quarter,
       (year(trade_date) + quarter(trade_date) // 4)::INT AS year, median(adjusted_close) AS price
FROM trusted_prices
GROUP BY ALL
