-- uses: normalized_accounts
SELECT DISTINCT conta, a.report, dt_refer, cnpj, cd_cvm, cd_conta, ds_conta, vl_conta
FROM normalized_accounts a
JOIN indicator_rules r ON r.report = a.report
WHERE match_value = CASE match_column WHEN 'cd_conta' THEN code WHEN 'ds_conta' THEN description END
