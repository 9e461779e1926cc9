-- Statement lines with their description lower-cased and stripped.
-- uses: statement_lines
SELECT report, cnpj_cia,
       lower(regexp_replace(ds_conta, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS description
FROM statement_lines
WHERE ds_conta IS NOT NULL
