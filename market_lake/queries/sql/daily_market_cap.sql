-- uses: active_companies, trusted_prices, trusted_share_capital
SELECT a.cnpj, a.stock, trade_date, close_price, s.dt_refer AS shares_date, total_stocks,
       CASE WHEN close_price > 0 THEN close_price * total_stocks END AS market_cap
FROM (SELECT DISTINCT cnpj, upper(stock) AS stock FROM active_companies) a
JOIN trusted_prices p ON p.stock = a.stock
ASOF LEFT JOIN (SELECT * FROM trusted_share_capital WHERE total_stocks > 0) s
       ON s.cnpj = a.cnpj AND s.dt_refer <= p.trade_date
