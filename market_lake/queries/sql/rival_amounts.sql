-- uses: statement_lines
SELECT report, cnpj_cia AS cnpj, dt_refer, cd_conta, dt_ini_exerc, versao,
       min(amount) AS low_amount, max(amount) AS high_amount
FROM (
    FROM statement_lines
    WHERE cnpj_cia IS NOT NULL AND dt_refer IS NOT NULL AND cd_conta IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY report, cnpj_cia, dt_refer, cd_conta
        ORDER BY dt_ini_exerc DESC NULLS LAST, versao DESC NULLS LAST
    ) = 1
)
WHERE versao IS NOT NULL AND (report <> 'dre' OR dt_ini_exerc IS NOT NULL)
GROUP BY ALL
HAVING high_amount - low_amount > 0.005
