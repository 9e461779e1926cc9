-- uses: trusted_accounts
SELECT * EXCLUDE (report) FROM trusted_accounts WHERE report = 'dre' AND cnpj = '99.000.001/0001-10'
