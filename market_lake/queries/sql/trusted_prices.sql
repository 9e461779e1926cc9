-- uses: active_companies
SELECT DISTINCT * FROM price_bars
WHERE trade_date >= DATE '2010-01-01' AND stock IN (SELECT upper(stock) FROM active_companies)
