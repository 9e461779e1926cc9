-- uses: trusted_tickers
SELECT *, CASE
    WHEN NOT regexp_full_match(clean_stock, '[A-Z]{4}[0-9]{1,2}') THEN 'placeholder'
    WHEN stock <> clean_stock THEN 'misspelt'
    WHEN holders > 1 THEN 'shared'
    WHEN last_bar IS NULL THEN 'unpriced'
    WHEN (SELECT max(trade_date) FROM price_bars) - last_bar > 365 THEN 'stale'
    ELSE 'ok'
END AS status
FROM (
    SELECT *, count(DISTINCT cnpj) OVER (PARTITION BY clean_stock) AS holders,
           (SELECT max(trade_date) FROM price_bars b WHERE b.stock = clean_stock) AS last_bar
    FROM (
        SELECT DISTINCT cnpj, stock, upper(trim(stock, ' ')) AS clean_stock
        FROM trusted_tickers WHERE cnpj IS NOT NULL
    )
)
