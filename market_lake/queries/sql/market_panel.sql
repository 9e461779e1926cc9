-- uses: join_fundamentals, quarterly_prices
SELECT f.*, p.price FROM join_fundamentals f JOIN quarterly_prices p USING (stock, year, quarter)
