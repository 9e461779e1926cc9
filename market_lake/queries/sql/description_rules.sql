-- The wordings of net income and equity.
SELECT * FROM (VALUES
    ('LUCRO', 'dre', 'lucro/prejuízo consolidado do período'),
    ('LUCRO', 'dre', 'lucro ou prejuízo líquido consolidado do período'),
    ('LUCRO', 'dre', 'lucro ou prejuízo líquido do período'),
    ('PATRIMONIO_LIQUIDO', 'bpp', 'patrimônio líquido'),
    ('PATRIMONIO_LIQUIDO', 'bpp', 'patrimônio líquido consolidado')
) AS rules(conta, report, description)
