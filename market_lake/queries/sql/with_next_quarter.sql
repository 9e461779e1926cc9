SELECT *, (quarter(trade_date) % 4 + 1)::INT AS quarter,
       (year(trade_date) + quarter(trade_date) // 4)::INT AS year
FROM price_bars
