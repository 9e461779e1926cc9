-- uses: consistent_bars
SELECT stock, trade_date, adjusted_close,
       close_price * coalesce(
           product(close_price / ((close_price + dividend_amount) * split_coefficient)) OVER (
               PARTITION BY stock ORDER BY trade_date
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ), 1
       ) AS rebuilt_close,
       adjusted_close / rebuilt_close AS vendor_ratio
FROM consistent_bars
