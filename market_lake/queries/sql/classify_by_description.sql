-- uses: normalized_accounts, description_rules
SELECT report, dt_refer, cnpj, cd_cvm, cd_conta, ds_conta, vl_conta, conta
FROM normalized_accounts JOIN description_rules USING (report, description)
