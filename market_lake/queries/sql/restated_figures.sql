-- uses: statement_lines
SELECT report, cnpj, dt_refer, cd_conta, dt_ini_exerc, versao,
       lag(versao) OVER figure AS previous_versao, lag(amount) OVER figure AS previous_amount,
       amount
FROM (
    SELECT report, cnpj_cia AS cnpj, dt_refer, cd_conta, dt_ini_exerc, versao, min(amount) AS amount
    FROM statement_lines
    WHERE cnpj_cia IS NOT NULL AND dt_refer IS NOT NULL AND cd_conta IS NOT NULL
      AND versao IS NOT NULL AND vl_conta IS NOT NULL
      AND (report <> 'dre' OR dt_ini_exerc IS NOT NULL)
    GROUP BY ALL
)
WINDOW figure AS (PARTITION BY report, cnpj, dt_refer, cd_conta, dt_ini_exerc ORDER BY versao)
QUALIFY abs(amount - previous_amount) > 0.005
