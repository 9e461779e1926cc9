SELECT * FROM fca_securities
WHERE data_referencia IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj_companhia, valor_mobiliario
    ORDER BY data_referencia DESC, codigo_negociacao NULLS LAST, data_fim_listagem NULLS LAST,
             data_fim_negociacao NULLS LAST, mercado NULLS LAST, segmento NULLS LAST
) = 1
