-- uses: statement_lines
SELECT report, dt_refer, cnpj_cia AS cnpj, cd_cvm, cd_conta, ds_conta, amount AS vl_conta
FROM (
    SELECT * FROM statement_lines
    QUALIFY row_number() OVER (
        PARTITION BY report, cnpj_cia, dt_refer, cd_conta
        ORDER BY dt_ini_exerc DESC NULLS LAST, versao DESC NULLS LAST, cd_cvm NULLS LAST,
                 ds_conta NULLS LAST, escala_moeda NULLS LAST, vl_conta NULLS LAST
    ) = 1
)
WHERE versao IS NOT NULL AND (report <> 'dre' OR dt_ini_exerc IS NOT NULL)
