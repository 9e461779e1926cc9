SELECT * FROM price_bars WHERE year(trade_date) >= 2010
