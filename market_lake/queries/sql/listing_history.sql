WITH forms AS (
    SELECT cnpj_companhia AS cnpj, valor_mobiliario, data_referencia AS day,
           codigo_negociacao AS stock, mercado, segmento,
           coalesce(data_fim_negociacao, data_fim_listagem) IS NULL AS is_live
    FROM fca_securities
    WHERE cnpj_companhia IS NOT NULL AND valor_mobiliario IS NOT NULL
      AND data_referencia IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, valor_mobiliario, day
        ORDER BY stock NULLS LAST, data_fim_listagem NULLS LAST, data_fim_negociacao NULLS LAST,
                 mercado NULLS LAST, segmento NULLS LAST
    ) = 1
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY cnpj, valor_mobiliario ORDER BY day)
           - row_number() OVER (
               PARTITION BY cnpj, valor_mobiliario, stock, mercado, segmento, is_live ORDER BY day
           ) AS run
    FROM forms
)
SELECT cnpj, valor_mobiliario, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY cnpj, valor_mobiliario ORDER BY min(day)) AS valid_to,
       stock, mercado, segmento, is_live
FROM runs
GROUP BY cnpj, valor_mobiliario, stock, mercado, segmento, is_live, run
