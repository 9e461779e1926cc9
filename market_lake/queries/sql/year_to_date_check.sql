-- uses: statement_lines
WITH figures AS (
    SELECT cnpj_cia AS cnpj, dt_refer, cd_conta, dt_ini_exerc, amount,
           date_trunc('quarter', dt_refer)::DATE AS first_day
    FROM statement_lines
    WHERE report = 'dre' AND versao IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, cd_conta, dt_refer, dt_ini_exerc ORDER BY versao DESC, amount
    ) = 1
)
SELECT f.cnpj, f.dt_refer, f.cd_conta, f.dt_ini_exerc, f.amount AS to_date_amount,
       p.amount AS previous_amount, q.amount AS quarter_amount,
       abs(f.amount - (p.amount + q.amount)) <= 1 AS agrees
FROM figures f
JOIN figures q ON q.cnpj = f.cnpj AND q.cd_conta = f.cd_conta
              AND q.dt_refer = f.dt_refer AND q.dt_ini_exerc = f.first_day
JOIN figures p ON p.cnpj = f.cnpj AND p.cd_conta = f.cd_conta
              AND p.dt_refer = f.first_day - 1 AND p.dt_ini_exerc = f.dt_ini_exerc
WHERE f.dt_ini_exerc < f.first_day AND f.dt_refer - f.dt_ini_exerc <= 365
