-- uses: company_quarters
SELECT c.cnpj, c.year, c.quarter, c.receita, c.lucro, c.ativo_total,
       (c.receita - e.receita) / nullif(abs(e.receita), 0) AS receita_growth,
       (c.lucro - e.lucro) / nullif(abs(e.lucro), 0) AS lucro_growth,
       (c.ativo_total - e.ativo_total) / nullif(abs(e.ativo_total), 0) AS ativo_total_growth
FROM company_quarters c
LEFT JOIN company_quarters e ON e.cnpj = c.cnpj AND e.year = c.year - 1 AND e.quarter = c.quarter
