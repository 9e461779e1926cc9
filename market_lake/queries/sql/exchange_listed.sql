SELECT * FROM fca_securities WHERE mercado = 'Bolsa'
