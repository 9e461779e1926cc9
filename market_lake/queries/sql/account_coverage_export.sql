SELECT year(dt_refer)::INT AS year, cd_conta, count(*) AS line_count
FROM (SELECT DISTINCT * FROM itr_dre WHERE cnpj_cia = '99.000.002/0001-61')
GROUP BY ALL
