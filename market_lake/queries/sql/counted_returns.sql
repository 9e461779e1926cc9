-- The returns that risk figures rest on.
-- uses: daily_returns
SELECT stock, trade_date, daily_return FROM daily_returns
WHERE gap_days <= 7 AND daily_return > -0.5 AND daily_return < 1
