SELECT cnpj_companhia AS cnpj, data_referencia AS dt_refer,
       quantidade_acoes_ordinarias AS on_stocks, quantidade_acoes_preferenciais AS pn_stocks,
       quantidade_total_acoes AS total_stocks
FROM fre_capital
WHERE tipo_capital = 'Capital Integralizado' AND data_referencia IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj, year(dt_refer), quarter(dt_refer)
    ORDER BY dt_refer DESC, on_stocks NULLS LAST, pn_stocks NULLS LAST, total_stocks NULLS LAST
) = 1
