SELECT * FROM fre_capital
WHERE data_referencia IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj_companhia, year(data_referencia), quarter(data_referencia)
    ORDER BY data_referencia DESC, tipo_capital NULLS LAST, quantidade_acoes_ordinarias NULLS LAST,
             quantidade_acoes_preferenciais NULLS LAST, quantidade_total_acoes NULLS LAST
) = 1
