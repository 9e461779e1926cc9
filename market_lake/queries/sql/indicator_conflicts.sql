-- uses: classified_accounts
SELECT cnpj, dt_refer, cd_cvm, conta, count(*) AS accounts, min(cd_conta) AS chosen_code,
       min(vl_conta) AS low_amount, max(vl_conta) AS high_amount
FROM classified_accounts
GROUP BY ALL
HAVING count(*) > 1
