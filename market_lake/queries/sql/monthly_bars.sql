-- uses: valid_bars
WITH months AS (
    SELECT stock, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bars,
           first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY trade_date) AS close_price,
           last(adjusted_close ORDER BY trade_date) AS adjusted_close,
           sum(volume)::BIGINT AS volume, sum(b.close_price * b.volume) AS traded_value
    FROM valid_bars b
    GROUP BY stock, month_start
)
SELECT m.*, m.adjusted_close / p.adjusted_close - 1 AS monthly_return
FROM months m
LEFT JOIN months p ON p.stock = m.stock AND p.month_start = m.month_start - INTERVAL 1 MONTH
