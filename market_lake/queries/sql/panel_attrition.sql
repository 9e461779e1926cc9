-- uses: trusted_accounts, trusted_tickers, consolidated_indicators, market_panel
SELECT cnpj, live_tickers, indicator_dates, panel_dates,
       CASE WHEN NOT has_assets THEN 'no_balance_sheet'
            WHEN live_tickers = 0 THEN 'no_live_ticker'
            WHEN indicator_dates = 0 THEN 'no_indicators'
            WHEN panel_dates = 0 THEN 'no_prices'
            ELSE 'in_panel' END AS stage
FROM (
    SELECT *,
           (SELECT count(DISTINCT stock) FROM trusted_tickers WHERE cnpj = c.cnpj) AS live_tickers,
           (SELECT count(DISTINCT dt_refer) FROM consolidated_indicators WHERE cnpj = c.cnpj)
               AS indicator_dates,
           (SELECT count(DISTINCT dt_refer) FROM market_panel WHERE cnpj = c.cnpj) AS panel_dates
    FROM (
        SELECT cnpj, bool_or(report = 'bpa') AS has_assets
        FROM trusted_accounts WHERE cnpj IS NOT NULL GROUP BY cnpj
    ) c
)
