-- uses: statement_lines
WITH revenue AS (
    SELECT cnpj_cia AS cnpj, dt_refer, dt_ini_exerc, versao, amount AS receita, dt_receb
    FROM statement_lines
    WHERE report = 'dre' AND cd_conta = '3.01' AND cnpj_cia IS NOT NULL AND dt_refer IS NOT NULL
      AND dt_ini_exerc IS NOT NULL AND versao IS NOT NULL AND amount IS NOT NULL
      AND dt_receb IS NOT NULL
), quarter_starts AS (
    SELECT cnpj, unnest(generate_series(
               date_trunc('quarter', min(dt_receb)), max(dt_receb), INTERVAL 3 MONTH
           )) AS first_day
    FROM revenue
    GROUP BY cnpj
)
SELECT cnpj, last_day(first_day + INTERVAL 2 MONTH) AS as_of, dt_refer, versao, receita
FROM quarter_starts JOIN revenue USING (cnpj)
WHERE dt_receb <= as_of
QUALIFY row_number() OVER (
    PARTITION BY cnpj, as_of ORDER BY dt_refer DESC, dt_ini_exerc DESC, versao DESC, receita
) = 1
