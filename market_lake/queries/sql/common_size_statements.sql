-- uses: refined_accounts
SELECT a.report, a.cnpj, a.dt_refer, a.cd_conta, a.vl_conta, b.vl_conta AS base_amount,
       CASE WHEN b.vl_conta > 0 THEN a.vl_conta / b.vl_conta END AS share_of_base
FROM refined_accounts a
LEFT JOIN refined_accounts b
       ON b.report = a.report AND b.cnpj = a.cnpj AND b.dt_refer = a.dt_refer
      AND b.cd_conta = CASE a.report WHEN 'dre' THEN '3.01' WHEN 'bpa' THEN '1' ELSE '2' END
WHERE a.dt_refer IS NOT NULL AND a.cd_conta IS NOT NULL
