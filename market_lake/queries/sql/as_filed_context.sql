-- The as-filed panel without its indicators: the tickers, share count and close of each receipt.
-- uses: statement_lines, trusted_share_capital
WITH filings AS (
    SELECT cnpj_cia AS cnpj, dt_refer, versao, max(dt_receb) AS received
    FROM (FROM statement_lines QUALIFY versao = min(versao) OVER (PARTITION BY cnpj_cia, dt_refer))
    GROUP BY ALL
), in_force AS (
    SELECT * FROM filings
    JOIN fca_securities ON cnpj_companhia = cnpj AND data_referencia <= received
    WHERE mercado = 'Bolsa'
      AND (valor_mobiliario = 'Unit' OR regexp_matches(valor_mobiliario, '[Aa](çõ|co)es'))
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, dt_refer, valor_mobiliario
        ORDER BY data_referencia DESC, codigo_negociacao NULLS LAST, data_fim_listagem NULLS LAST,
                 data_fim_negociacao NULLS LAST
    ) = 1
)
SELECT l.*, s.dt_refer AS shares_date, total_stocks, trade_date AS price_date, close_price
FROM (
    SELECT DISTINCT cnpj, upper(codigo_negociacao) AS stock, dt_refer, versao, received
    FROM in_force
    WHERE data_fim_listagem IS NULL AND data_fim_negociacao IS NULL
      AND length(codigo_negociacao) IN (5, 6)
) l
ASOF LEFT JOIN (SELECT * FROM trusted_share_capital WHERE total_stocks > 0) s
       ON s.cnpj = l.cnpj AND s.dt_refer <= l.received
ASOF LEFT JOIN (SELECT * FROM price_bars WHERE close_price > 0) b
       ON b.stock = l.stock AND b.trade_date <= l.received
