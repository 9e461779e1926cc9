-- Trusted accounts with their code and description lower-cased and stripped.
-- uses: trusted_accounts
SELECT *,
       lower(regexp_replace(cd_conta, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS code,
       lower(regexp_replace(ds_conta, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS description
FROM trusted_accounts
