-- The distinct bars with a positive adjusted close.
SELECT DISTINCT * FROM price_bars WHERE adjusted_close > 0
