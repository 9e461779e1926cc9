-- uses: trusted_tickers
SELECT * FROM price_bars WHERE stock IN (SELECT upper(stock) FROM trusted_tickers)
