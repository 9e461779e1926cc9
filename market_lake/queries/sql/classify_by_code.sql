-- uses: normalized_accounts
SELECT report, dt_refer, cnpj, cd_cvm, cd_conta, ds_conta, vl_conta, conta
FROM normalized_accounts
JOIN (VALUES
    ('RECEITA', 'dre', '3.01'),
    ('ATIVO_TOTAL', 'bpa', '1'),
    ('ATIVO_CIRCULANTE', 'bpa', '1.01'),
    ('PASSIVO_TOTAL', 'bpp', '2'),
    ('PASSIVO_CIRCULANTE', 'bpp', '2.01')
) AS rules(conta, report, code) USING (report, code)
