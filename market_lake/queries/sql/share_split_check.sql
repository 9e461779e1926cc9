-- uses: trusted_tickers, trusted_share_capital
WITH steps AS (
    SELECT cnpj, lag(dt_refer) OVER dates AS previous_date, dt_refer,
           total_stocks / lag(total_stocks) OVER dates AS change_ratio
    FROM trusted_share_capital
    WHERE total_stocks > 0
    WINDOW dates AS (PARTITION BY cnpj ORDER BY dt_refer)
)
SELECT cnpj, t.stock, previous_date, dt_refer, change_ratio,
       coalesce(product(split_coefficient), 1) AS split_factor,
       abs(change_ratio / split_factor - 1) <= 0.01 AS agrees
FROM steps
JOIN (SELECT DISTINCT cnpj, upper(stock) AS stock FROM trusted_tickers) t USING (cnpj)
LEFT JOIN (SELECT DISTINCT * FROM price_bars WHERE split_coefficient > 0) b
    ON b.stock = t.stock AND trade_date > previous_date AND trade_date <= dt_refer
GROUP BY cnpj, t.stock, previous_date, dt_refer, change_ratio
HAVING change_ratio <> 1 OR abs(split_factor - 1) > 0.01
