SELECT *, quarter(data_referencia)::INT AS quarter, year(data_referencia)::INT AS year
FROM fre_capital
