-- uses: consolidated_indicators
SELECT cnpj, dt_refer, cd_cvm, ativo_total, passivo_total,
       ativo_total - passivo_total AS difference,
       CASE WHEN difference IS NULL THEN 'incomplete'
            WHEN abs(difference) <= 1 THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM consolidated_indicators
