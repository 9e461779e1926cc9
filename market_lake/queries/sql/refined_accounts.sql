-- uses: trusted_accounts, active_companies
SELECT * FROM trusted_accounts WHERE cnpj IN (SELECT cnpj FROM active_companies)
