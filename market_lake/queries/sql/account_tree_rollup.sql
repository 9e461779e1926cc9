-- uses: trusted_accounts
WITH filed AS (
    SELECT * FROM trusted_accounts
    WHERE cnpj IS NOT NULL AND dt_refer IS NOT NULL AND cd_conta IS NOT NULL
), below AS (
    SELECT report, cnpj, dt_refer, cd_conta, vl_conta, left(cd_conta, place - 1) AS ancestor
    FROM (SELECT *, unnest(generate_series(1, length(cd_conta))) AS place FROM filed)
    WHERE cd_conta[place] = '.'
), totals AS (
    SELECT report, cnpj, dt_refer, ancestor AS cd_conta, count(*) AS leaves,
           sum(vl_conta) AS leaf_sum
    FROM below
    ANTI JOIN (SELECT report, cnpj, dt_refer, ancestor AS cd_conta FROM below)
        USING (report, cnpj, dt_refer, cd_conta)
    GROUP BY report, cnpj, dt_refer, ancestor
)
SELECT report, cnpj, dt_refer, cd_conta, len(string_split(cd_conta, '.'))::INT AS depth, leaves,
       leaf_sum, vl_conta AS reported_amount
FROM totals LEFT JOIN filed USING (report, cnpj, dt_refer, cd_conta)
