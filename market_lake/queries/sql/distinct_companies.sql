-- uses: trusted_accounts
SELECT DISTINCT cnpj, cd_cvm FROM trusted_accounts WHERE report = 'bpa'
