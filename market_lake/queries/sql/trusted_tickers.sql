SELECT DISTINCT cnpj_companhia AS cnpj, data_referencia AS dt_refer, segmento,
       codigo_negociacao AS stock
FROM (
    SELECT * FROM fca_securities
    WHERE mercado = 'Bolsa' AND data_referencia IS NOT NULL
      AND (valor_mobiliario = 'Unit' OR regexp_matches(valor_mobiliario, '[Aa](çõ|co)es'))
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_companhia, valor_mobiliario
        ORDER BY data_referencia DESC, codigo_negociacao NULLS LAST, data_fim_listagem NULLS LAST,
                 data_fim_negociacao NULLS LAST, segmento NULLS LAST
    ) = 1
)
WHERE data_fim_negociacao IS NULL AND data_fim_listagem IS NULL
  AND length(codigo_negociacao) IN (5, 6)
