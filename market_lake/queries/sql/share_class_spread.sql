-- uses: trusted_tickers
WITH closes AS (
    SELECT DISTINCT cnpj, b.stock, trade_date, close_price
    FROM trusted_tickers t JOIN price_bars b ON b.stock = upper(t.stock)
    WHERE close_price > 0
)
SELECT cnpj, a.stock AS stock_a, b.stock AS stock_b, year(trade_date)::INT AS year,
       quarter(trade_date)::INT AS quarter, count(*) AS shared_days,
       avg(b.close_price / a.close_price) AS mean_ratio,
       min(b.close_price / a.close_price) AS low_ratio,
       max(b.close_price / a.close_price) AS high_ratio
FROM closes a JOIN closes b USING (cnpj, trade_date)
WHERE a.stock < b.stock
GROUP BY ALL
