SELECT * FROM fca_securities WHERE data_fim_negociacao IS NULL AND data_fim_listagem IS NULL
