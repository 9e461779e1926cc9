SELECT * FROM fre_capital WHERE tipo_capital = 'Capital Integralizado'
