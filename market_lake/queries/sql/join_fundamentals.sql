-- uses: active_companies, company_fundamentals
SELECT a.cnpj, a.stock, a.segmento, f.* EXCLUDE (cnpj)
FROM active_companies a JOIN company_fundamentals f ON f.cnpj = a.cnpj
