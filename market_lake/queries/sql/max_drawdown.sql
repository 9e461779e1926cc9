-- uses: valid_bars
WITH troughs AS (
    SELECT stock, trade_date, peak, 1 - adjusted_close / peak AS drawdown
    FROM (
        SELECT *, max(adjusted_close) OVER (PARTITION BY stock ORDER BY trade_date) AS peak
        FROM valid_bars
    )
    QUALIFY row_number() OVER (PARTITION BY stock ORDER BY adjusted_close / peak, trade_date) = 1
)
SELECT stock, drawdown,
       min(b.trade_date) FILTER (drawdown > 0 AND adjusted_close = peak) AS peak_date,
       min(t.trade_date) FILTER (drawdown > 0) AS trough_date,
       min(b.trade_date)
           FILTER (drawdown > 0 AND adjusted_close >= peak AND b.trade_date > t.trade_date)
           AS recovery_date
FROM troughs t JOIN valid_bars b USING (stock)
GROUP BY stock, drawdown
