-- uses: consolidated_indicators
SELECT cnpj, dt_refer, cd_cvm,
       CASE WHEN receita > 0 THEN lucro / receita END AS net_margin,
       CASE WHEN patrimonio_liquido > 0 THEN lucro / patrimonio_liquido END AS return_on_equity,
       CASE WHEN ativo_total > 0 THEN receita / ativo_total END AS asset_turnover,
       CASE WHEN passivo_circulante > 0 THEN ativo_circulante / passivo_circulante END
           AS current_ratio,
       CASE WHEN patrimonio_liquido > 0
            THEN (passivo_total - patrimonio_liquido) / patrimonio_liquido END AS debt_to_equity
FROM consolidated_indicators
