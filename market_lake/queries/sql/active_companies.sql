-- uses: trusted_accounts, trusted_tickers
SELECT cnpj, cd_cvm, dt_refer, segmento, stock
FROM (SELECT DISTINCT cnpj, cd_cvm FROM trusted_accounts WHERE report = 'bpa')
JOIN trusted_tickers USING (cnpj)
