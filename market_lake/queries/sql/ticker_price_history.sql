SELECT * FROM price_bars WHERE stock = upper('rzuk3')
