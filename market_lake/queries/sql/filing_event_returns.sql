-- uses: trusted_tickers, market_index
WITH market AS (
    SELECT trade_date, market_return, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM market_index
), filings AS (
    SELECT cnpj_cia AS cnpj, dt_refer, min(dt_receb) AS published
    FROM itr_dre WHERE dt_refer IS NOT NULL GROUP BY ALL
    HAVING published >= (SELECT min(trade_date) FROM market)
), days AS (
    SELECT cnpj, dt_refer, stock, published, m.day_no - zero.day_no AS day_no,
           (1 + daily_return) / (1 + m.market_return) AS factor
    FROM filings
    ASOF JOIN market zero ON published <= zero.trade_date
    JOIN (SELECT DISTINCT cnpj, upper(stock) AS stock FROM trusted_tickers) USING (cnpj)
    JOIN counted_returns r USING (stock)
    JOIN market m ON m.trade_date = r.trade_date
)
SELECT cnpj, dt_refer, stock, published,
       count(*) FILTER (day_no <= 1) AS reaction_days, product(factor) FILTER (day_no <= 1) AS reaction,
       count(*) FILTER (day_no > 1) AS drift_days, product(factor) FILTER (day_no > 1) AS drift
FROM days WHERE day_no BETWEEN -1 AND 60
GROUP BY ALL
