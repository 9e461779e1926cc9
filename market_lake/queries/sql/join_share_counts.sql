-- uses: consolidated_indicators, trusted_share_capital
SELECT i.*, quarter(i.dt_refer)::INT AS quarter, year(i.dt_refer)::INT AS year, s.total_stocks
FROM consolidated_indicators i
LEFT JOIN trusted_share_capital s
       ON s.cnpj = i.cnpj AND date_trunc('quarter', s.dt_refer) = date_trunc('quarter', i.dt_refer)
