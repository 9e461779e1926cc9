SELECT stock, year(trade_date)::INT AS year, count(*) FILTER (dividend_amount > 0) AS payments,
       coalesce(sum(dividend_amount) FILTER (dividend_amount > 0), 0) AS dividends,
       coalesce(sum(dividend_amount / close_price) FILTER (dividend_amount > 0), 0)
           AS dividend_yield,
       coalesce(product(split_coefficient) FILTER (split_coefficient > 0), 1) AS split_factor
FROM (SELECT DISTINCT * FROM price_bars WHERE close_price > 0)
GROUP BY ALL
