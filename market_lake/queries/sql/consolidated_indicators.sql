-- uses: classified_accounts
SELECT dt_refer, cnpj, cd_cvm,
       max(vl_conta) FILTER (conta = 'RECEITA') AS receita,
       max(vl_conta) FILTER (conta = 'LUCRO') AS lucro,
       max(vl_conta) FILTER (conta = 'ATIVO_TOTAL') AS ativo_total,
       max(vl_conta) FILTER (conta = 'ATIVO_CIRCULANTE') AS ativo_circulante,
       max(vl_conta) FILTER (conta = 'PASSIVO_TOTAL') AS passivo_total,
       max(vl_conta) FILTER (conta = 'PASSIVO_CIRCULANTE') AS passivo_circulante,
       max(vl_conta) FILTER (conta = 'PATRIMONIO_LIQUIDO') AS patrimonio_liquido
FROM (
    SELECT * FROM classified_accounts
    QUALIFY row_number() OVER (
        PARTITION BY dt_refer, cnpj, cd_cvm, conta ORDER BY cd_conta IS NULL, cd_conta
    ) = 1
)
GROUP BY dt_refer, cnpj, cd_cvm
