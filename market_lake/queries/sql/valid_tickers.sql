SELECT * FROM fca_securities WHERE length(codigo_negociacao) IN (5, 6)
