-- uses: valid_bars
SELECT b.stock, b.trade_date, p.trade_date AS previous_date,
       (b.trade_date - p.trade_date)::INT AS gap_days,
       b.adjusted_close / p.adjusted_close - 1 AS daily_return
FROM valid_bars b
ASOF JOIN valid_bars p ON p.stock = b.stock AND p.trade_date < b.trade_date
