-- The distinct bars whose close, dividend and split can be used.
SELECT DISTINCT * FROM price_bars
WHERE close_price > 0 AND split_coefficient > 0 AND dividend_amount >= 0
